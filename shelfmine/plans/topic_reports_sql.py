"""DuckDB SQL equivalents of the plans in `shelfmine.plans.topic_reports`."""

from shelfmine.corpora_sql import LINE_CTES, MODEL_CTES

TOP_TOPIC_TERMS = """
SELECT *, row_number() OVER (PARTITION BY model_id, topic ORDER BY beta, term)::INT AS level
FROM (SELECT *, rank() OVER (PARTITION BY model_id, topic ORDER BY beta DESC)::INT AS place
      FROM model_terms QUALIFY place <= 5)"""

TOPIC_SUMMARY = """
SELECT * FROM (SELECT model_id, topic, avg(gamma) AS share FROM model_documents GROUP BY ALL)
JOIN (SELECT model_id, topic, array_to_string(list(term ORDER BY beta DESC, term)[1:5], ', ') AS top_terms
      FROM model_terms GROUP BY ALL) USING (model_id, topic)"""

TERM_RELEVANCE = f"""{MODEL_CTES}
SELECT model_id, topic,
       row_number() OVER (PARTITION BY model_id, topic ORDER BY round(relevance, 6) DESC, term)::INT AS place,
       term, relevance, beta / marginal AS lift
FROM (SELECT *, 0.6 * ln(beta) + 0.4 * ln(beta / marginal) AS relevance FROM weighted WHERE beta > 0)
QUALIFY place <= 30"""

TERM_SALIENCY = f"""{MODEL_CTES},
scored AS (
    SELECT model_id, term, max(marginal) * sum(beta / beta_sum * ln(beta / beta_sum / share)) AS saliency
    FROM weighted WHERE beta > 0 GROUP BY ALL)
SELECT model_id, row_number() OVER (PARTITION BY model_id ORDER BY round(saliency, 9) DESC, term)::INT AS place,
       term, saliency
FROM scored QUALIFY place <= 30"""

TOPIC_DISTANCES = f"""{MODEL_CTES}
SELECT model_id, a.topic AS topic_a, b.topic AS topic_b,
       sum(CASE WHEN a.beta > 0 THEN a.beta * ln(2 * a.beta / (a.beta + b.beta)) ELSE 0 END
         + CASE WHEN b.beta > 0 THEN b.beta * ln(2 * b.beta / (a.beta + b.beta)) ELSE 0 END) / 2 AS divergence,
       max(a.share) AS share_a, max(b.share) AS share_b
FROM weighted a JOIN weighted b USING (model_id, term) WHERE a.topic < b.topic GROUP BY ALL"""

TOPIC_CORRELATIONS = """
SELECT model_id, a.topic AS topic_a, b.topic AS topic_b, count(*) AS documents,
       CASE WHEN min(a.gamma) < max(a.gamma) AND min(b.gamma) < max(b.gamma)
            THEN corr(a.gamma, b.gamma) END AS correlation
FROM model_documents a JOIN model_documents b USING (model_id, document) WHERE a.topic < b.topic GROUP BY ALL"""

TOPIC_TOP_DOCUMENTS = """
SELECT model_id, topic, document, gamma, leads,
       count(*) FILTER (leads) OVER (PARTITION BY model_id, topic) AS led_documents
FROM (SELECT *, row_number() OVER (PARTITION BY model_id, document ORDER BY gamma DESC, topic) = 1 AS leads
      FROM model_documents)
QUALIFY rank() OVER (PARTITION BY model_id, topic ORDER BY gamma DESC) <= 5"""

KEYWORD_TOPICS = f"""{MODEL_CTES}
SELECT model_id, term, topic, share * beta / marginal AS probability,
       rank() OVER (PARTITION BY model_id, topic ORDER BY beta DESC)::INT AS place
FROM weighted QUALIFY term IN (FROM keywords) AND marginal > 0"""

TOPIC_EMOTION_PROFILE = f"""{MODEL_CTES},
asked AS (
    SELECT *, term AS word, unnest((SELECT list(DISTINCT sentiment) FROM emotion_lexicon)) AS sentiment
    FROM model_terms)
SELECT model_id, topic, sentiment, coalesce(sum(beta) FILTER (word_labels.word IS NOT NULL), 0) AS weight
FROM asked LEFT JOIN word_labels USING (word, sentiment) GROUP BY ALL"""

TOPIC_COUNT_CURVE = """
WITH usable AS (
    SELECT *, min(log_likelihood) OVER (PARTITION BY sweep_id, topics) AS lowest
    FROM (SELECT DISTINCT * FROM sweep_samples WHERE log_likelihood IS NOT NULL)),
scores AS (
    SELECT sweep_id, topics, count(*) AS samples,
           min(lowest) - ln(list_avg(list_sort(list(exp(lowest - log_likelihood))))) AS score
    FROM usable GROUP BY ALL)
SELECT *, (score - min(score) OVER sweep) / nullif(max(score) OVER sweep - min(score) OVER sweep, 0) AS scaled,
       (score - lag(score) OVER rising) / (topics - lag(topics) OVER rising) AS gain,
       row_number() OVER (PARTITION BY sweep_id ORDER BY score DESC, topics) = 1 AS best
FROM scores WINDOW sweep AS (PARTITION BY sweep_id), rising AS (PARTITION BY sweep_id ORDER BY topics)"""

TOPIC_COHERENCE = f"""{LINE_CTES},
held AS (SELECT DISTINCT book_id, chapter, word AS term FROM tokens WHERE chapter > 0),
top AS (
    SELECT *, beta / sum(beta) OVER (PARTITION BY model_id, term) AS own_share FROM model_terms WHERE beta > 0
    QUALIFY row_number() OVER (PARTITION BY model_id, topic ORDER BY beta DESC, term) <= 10),
holders AS (
    SELECT *, coalesce((SELECT list(book_id || '_' || chapter) FROM held WHERE term = top.term), []) AS chapters,
           (SELECT count(DISTINCT document) FROM chapters) AS total
    FROM top),
pairs AS (
    SELECT a.model_id, a.topic, len(a.chapters) / a.total AS p_a, len(b.chapters) / a.total AS p_b,
           len(list_intersect(a.chapters, b.chapters)) / a.total AS p_both
    FROM holders a JOIN holders b ON a.model_id = b.model_id AND a.topic = b.topic AND a.term < b.term),
coherences AS (
    SELECT model_id, topic,
           avg(CASE p_both WHEN 0 THEN -1 WHEN 1 THEN 1 ELSE ln(p_both / (p_a * p_b)) / -ln(p_both) END) AS coherence
    FROM pairs GROUP BY ALL)
SELECT model_id, topic, coherence, avg(own_share) AS exclusivity, count_if(len(chapters) > 0)::INT AS seen
FROM holders LEFT JOIN coherences USING (model_id, topic) GROUP BY ALL"""
