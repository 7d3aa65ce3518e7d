"""Configuration for the study of challenged books: word lists, chart thresholds and model sizes.

Operators take these values as arguments. Only the built-in analyses and jobs reference them directly.
"""

# Additional stop words: archaic pronouns, and licence and heading boilerplate from raw files.
ARCHAIC_PRONOUNS = ("thee", "thy", "thou")
FILE_NOISE_WORDS = ("project", "gutenberg", "chapter")

# Exclude a phrase if it has one of these words at the given 1-based position.
PHRASE_EXCLUSIONS = {1: ("thou", "walt"), 2: ("thou",)}

# The short stop list, applied when text is cleaned for the correlated topic model.
CLEANING_STOP_LIST = "basic"

# The sensitive keywords that books are screened for.
KEYWORDS = ("love", "death", "man", "woman", "body", "sex")

# Quote searches. A line must match every "+"-separated term of a search.
PAIRED_SEARCHES = ("love+man", "love+woman")
REPORT_SEARCHES = ("love", "death", "man", "woman", "body")
BOOK_STUDY_SEARCHES = ("love", "love+man", "love+woman", "sex", "death")
QUOTES_PER_SEARCH = 10

# Regular expressions for word forms, headings and years, searched for in addition to the lexicon words.
PATTERN_SEARCHES = ("lov(e|ing)", "[Dd]eath|dying", "wom[ae]n", "^BOOK", "[0-9]{4}")

# Words that reverse the polarity of the following word.
NEGATORS = ("not", "no", "never", "without")

# A word is included in a bar chart, or drawn in black, when its count exceeds these thresholds.
CHAPTER_BAR_THRESHOLD = 88
CHAPTER_CLOUD_THRESHOLD = 140
FILE_THRESHOLD = 170
TITLE_THRESHOLD = 240

# Number of words shown per chart panel and per topic.
TOP_WORDS = 5

# Random seeds for the chapter-level and book-level models.
CHAPTER_SEED = 1234
BOOK_SEED = 588

# The topic counts that the study compares, and the search range for model selection.
SMALL_TOPIC_COUNT = 5
MEDIUM_TOPIC_COUNT = 10
LARGE_TOPIC_COUNT = 34
SWEEP_TOPIC_COUNTS = tuple(range(10, 76, 5))
