"""Queries that run each operator with its production settings over a full table in an input directory.

The tables are ``documents`` (``doc_id, text``), ``benchmark`` (``item_id, text``), ``labels`` (``doc_id, toxic``),
``pages`` (``page_id, url``) and ``conversations`` (``conv_id, turn, role, text``). Where an operator produces large
arrays of IDs, the query returns their checksums instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmine.llm.conversation_repair import repair_conversations
from shelfmine.llm.decontamination import flag_contaminated
from shelfmine.llm.language_model import score_documents
from shelfmine.llm.line_dedup import remove_duplicate_chunks
from shelfmine.llm.order_minhash import add_fingerprints
from shelfmine.llm.packing import pack_documents
from shelfmine.llm.prefix_trie import build_prefix_trie
from shelfmine.llm.quality import measure_quality
from shelfmine.llm.sharding import assign_shards, shard_for_key
from shelfmine.llm.simhash import find_near_duplicates
from shelfmine.llm.token_store import write_token_store
from shelfmine.llm.tokenizing import ids_checksum, resolve_tokenizer_path
from shelfmine.llm.toxicity import learn_toxicity, score_toxicity
from shelfmine.llm.url_filter import apply_url_rules
from shelfmine.sources.library import Library
from shelfmine.workspace import stage

STORE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
NUM_SHARDS = 16
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def stored_token_ids(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read back each document's offset, token count and checksum."""
    docs = Library(spark, input_dir).table("documents")
    stored_docs = write_token_store(
        docs, resolve_tokenizer_path(STORE_TOKENIZER, tokenizer_dir), END_ID
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", ids_checksum("ids").alias("ids_crc32")
    )


def repetition_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return measure_quality(_documents(spark, input_dir)).drop("text")


def simhash_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and the minimum ID in its near-duplicate component."""
    components = find_near_duplicates(_documents(spark, input_dir))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained with one of seven folds held out."""
    return score_documents(_documents(spark, input_dir), train=~_is_in_fold(2, of=7))


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove chunks of lines seen earlier in the corpus, and return each document's text and the amount removed."""
    return remove_duplicate_chunks(
        Library(spark, input_dir).table("documents").select("doc_id", "text")
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching items."""
    return flag_contaminated(
        _documents(spark, input_dir), Library(spark, input_dir).as_stored("benchmark")
    )


def packed_sequences(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into training chunks. Each chunk occupies its own sequence, so its offset is always 0."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    packed = pack_documents(
        _documents(spark, input_dir), tokenizer_path, END_ID, ordered=False
    ).sequences()
    checksum = ids_checksum("ids").alias("ids_crc32")
    offset = F.lit(0).cast("long").alias("offset")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "slot",
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_array).toDF("host", "path", "verdict")
    return apply_url_rules(
        Library(spark, input_dir).as_stored("pages").select("page_id", "url"), rules
    ).drop("url")


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained with the labels of one of five folds held out."""
    docs = _documents(spark, input_dir)
    held_out = _is_in_fold(0, of=5)
    model = learn_toxicity(
        docs, Library(spark, input_dir).as_stored("labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_matches"
    )


def rendezvous_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus the shard it would be assigned after adding one more shard."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.length(text).cast("long") + 1).alias("size")
    checksum = F.crc32(text).alias("text_crc32")
    records = (
        Library(spark, input_dir)
        .table("documents")
        .select("doc_id", size, checksum, F.lit("key").alias("law"))
    )
    assigned = assign_shards(
        stage(records), NUM_SHARDS, tie_break=["text_crc32", "size"]
    )
    return assigned.withColumn("grown_shard", shard_for_key("doc_id", NUM_SHARDS + 1))


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hex-encoded Order MinHash fingerprint."""
    fingerprints = add_fingerprints(_documents(spark, input_dir))
    return fingerprints.select(
        "doc_id", F.lower(F.hex("fingerprint")).alias("fingerprint")
    )


def repaired_turns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each conversation's turns after its minimum-cost repair, with the edit that produced each turn."""
    return repair_conversations(
        Library(spark, input_dir).as_stored("conversations")
    ).turns()


def conversation_prefixes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every distinct conversation prefix with its conversation count and prefix-caching savings."""
    return build_prefix_trie(
        Library(spark, input_dir).as_stored("conversations")
    ).nodes()


def _documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return Library(spark, input_dir).texts("documents").select("doc_id", "text")


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
