"""Common table expressions (CTEs) shared by the DuckDB versions of the queries."""

from __future__ import annotations


def build_statement(*parts: str) -> str:
    """Build a ``WITH`` statement from CTEs followed by a final ``SELECT``."""
    *ctes, select = parts
    return "WITH " + ",\n".join(ctes) + "\n" + select


# The last regex alternative consumes an unterminated quoted item and the rest of the input.
TOKENS = r"""list_transform(
    list_filter(
        regexp_extract_all(
            coalesce(ingredients, ''), $$(?s)('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|['"].*$$, 1),
        lambda item: length(item) > 2),
    lambda item: lower(item[2:-2]))"""

WORDS = r"regexp_extract_all(lower(coalesce(text, '')), '\p{L}+')"


def joined(tokens: str, separator: str = "|") -> str:
    return f"coalesce(array_to_string({tokens}, '{separator}'), '')"


def seeded_hash(salt: str) -> str:
    return f"('0x' || md5('{salt}:42:' || id)[1:8])::BIGINT"


def parsed(source: str = "recipes") -> str:
    """Build the ``parsed`` CTE, which adds ``tokens`` and their sorted ``list`` to the source."""
    return f"parsed AS (SELECT *, {TOKENS} AS tokens, list_sort(tokens) AS list FROM {source})"


PARSED = parsed()

OCCURRENCES = "occurrences AS (SELECT id, cuisine, unnest(tokens) AS token FROM parsed)"

SPLIT_EXPR = f"IF({seeded_hash('split')} / 4294967296 < 0.8, 'train', 'test')"

SPLITS = (
    f"sides AS (SELECT *, {SPLIT_EXPR} AS side FROM parsed WHERE cuisine IS NOT NULL)"
)

CLASSES = """classes AS (
    SELECT cuisine, count(*) AS size, sum(count(*)) OVER () / (10 * count(*)) AS weight,
        (row_number() OVER (ORDER BY count(*) DESC, cuisine) - 1)::INT AS label
    FROM parsed WHERE cuisine IS NOT NULL GROUP BY cuisine)"""

DISPOSITIONS = f"""{SPLITS}, {CLASSES},
fates AS (
    SELECT *, ({seeded_hash('fold')} % 5)::INT AS fold, CASE
        WHEN side = 'test' THEN 'test'
        WHEN count(DISTINCT cuisine) OVER copies > 1 THEN 'conflict'
        WHEN id > min(id) OVER copies THEN 'duplicate'
        ELSE 'train' END AS fate
    FROM sides WINDOW copies AS (PARTITION BY side, list)),
train AS (FROM fates WHERE fate = 'train'),
test AS (FROM fates WHERE fate = 'test')"""

VOCABULARY_SIZE = "(SELECT greatest(count(DISTINCT token), 1)::INT FROM occurrences)"


def _rotate_left(word: str, bits: int) -> str:
    return f"(({word}) * {2**bits} % 4294967296 + ({word}) // {2 ** (32 - bits)})"


def build_hashes_cte(source: str = "occurrences") -> str:
    """Build the ``hashes`` CTE: signed MurmurHash3 (x86, 32-bit, seed 42) per distinct token."""
    return f"""hashes AS (
    WITH blocks AS (
        SELECT token, strlen(token) AS bytes, list_transform(
            list_transform(
                regexp_extract_all(hex(encode(token)) || '000000', '.{{8}}'),
                lambda b: ('0x' || b[7:8] || b[5:6] || b[3:4] || b[1:2])::BIGINT::HUGEINT),
            lambda w: {_rotate_left("w * 3432918353 % 4294967296", 15)} * 461845907 % 4294967296
        ) AS words
        FROM (SELECT DISTINCT token FROM {source})),
    body AS (
        SELECT *, list_reduce(
            list_prepend(42::HUGEINT, words[1:bytes // 4]),
            lambda h, w: ({_rotate_left("xor(h, w)", 13)} * 5 + 3864292196) % 4294967296) AS h
        FROM blocks),
    tail AS (SELECT token, xor(xor(h, IF(bytes % 4 = 0, 0, words[-1])), bytes) AS h FROM body),
    mixed AS (SELECT token, xor(h, h >> 16) * 2246822507 % 4294967296 AS h FROM tail),
    remixed AS (SELECT token, xor(h, h >> 13) * 3266489909 % 4294967296 AS h FROM mixed)
    SELECT token, (xor(h, h >> 16) - 4294967296 * (h >> 31))::BIGINT AS hash FROM remixed)"""


def bucket(num_features: str = VOCABULARY_SIZE) -> str:
    return f"((hash % {num_features} + {num_features}) % {num_features})::INT"


TERM_COUNTS = f"""{OCCURRENCES}, {build_hashes_cte()},
token_buckets AS (SELECT token, {bucket()} AS bucket FROM hashes),
term_counts AS (
    SELECT id, bucket, count(*)::INT AS tf
    FROM occurrences JOIN token_buckets USING (token) GROUP BY id, bucket)"""


def build_naive_bayes_ctes(
    prefix: str,
    trials: str = f"SELECT 0, {VOCABULARY_SIZE}, 2",
    training: str = "SELECT 0, id, cuisine, 1, tokens FROM train",
    scoring: str = "SELECT 0, id, cuisine, tokens FROM test",
) -> str:
    """Build CTEs that fit and apply one Naive Bayes model per trial.

    The outputs are ``<prefix>_model``, ``<prefix>_scores`` and ``<prefix>_predictions``.
    ``trials`` selects (trial, feature count, smoothing), ``training`` selects (trial, id, cuisine,
    weight, tokens), and ``scoring`` selects (trial, id, cuisine, tokens). The ``hashes`` and
    ``classes`` CTEs must already be defined.
    """

    def build_term_counts_sql(source: str) -> str:
        return f"""
            SELECT trial, id, {bucket("num_features")} AS bucket, count(*) AS tf
            FROM (SELECT trial, id, unnest(tokens) AS token FROM {source})
            JOIN hashes USING (token) JOIN {prefix}_trials USING (trial) GROUP BY ALL"""

    return f"""
{prefix}_trials(trial, num_features, smoothing) AS ({trials}),
{prefix}_training(trial, id, cuisine, weight, tokens) AS ({training}),
{prefix}_scoring(trial, id, cuisine, tokens) AS ({scoring}),
{prefix}_vectors AS ({build_term_counts_sql(f"{prefix}_training")}),
{prefix}_idf AS (
    SELECT trial, bucket, ln((n + 1) / (coalesce(doc_freq, 0) + 1)) AS idf
    FROM (SELECT trial, unnest(range(num_features))::INT AS bucket FROM {prefix}_trials)
    JOIN (SELECT trial, count(*) AS n FROM {prefix}_training GROUP BY trial) USING (trial)
    LEFT JOIN (SELECT trial, bucket, count(*) AS doc_freq FROM {prefix}_vectors GROUP BY ALL)
        USING (trial, bucket)),
{prefix}_priors AS (
    SELECT trial, cuisine, n_recipes,
        ln((mass + smoothing) / sum(mass + smoothing) OVER (PARTITION BY trial)) AS log_prior
    FROM (SELECT trial, cuisine, count(*) AS n_recipes, sum(weight) AS mass
          FROM {prefix}_training GROUP BY ALL)
    JOIN {prefix}_trials USING (trial)),
{prefix}_sums AS (
    SELECT trial, cuisine, bucket, sum(weight * tf * idf) AS total
    FROM {prefix}_vectors JOIN {prefix}_training USING (trial, id) JOIN {prefix}_idf USING (trial, bucket)
    GROUP BY ALL),
{prefix}_model AS MATERIALIZED (
    SELECT trial, cuisine, bucket, n_recipes, idf, log_prior,
        ln((coalesce(total, 0) + smoothing)
            / sum(coalesce(total, 0) + smoothing) OVER (PARTITION BY trial, cuisine)
        ) AS log_likelihood
    FROM {prefix}_priors JOIN {prefix}_trials USING (trial) JOIN {prefix}_idf USING (trial)
    LEFT JOIN {prefix}_sums USING (trial, cuisine, bucket)),
{prefix}_evidence AS (
    SELECT trial, id, cuisine AS candidate, sum(tf * idf * log_likelihood) AS evidence
    FROM ({build_term_counts_sql(f"{prefix}_scoring")}) JOIN {prefix}_model USING (trial, bucket) GROUP BY ALL),
{prefix}_scores AS (
    SELECT trial, id, cuisine, candidate, label, log_prior + coalesce(evidence, 0) AS score
    FROM {prefix}_scoring
    JOIN (SELECT trial, cuisine AS candidate, label, log_prior
          FROM {prefix}_priors JOIN classes USING (cuisine)) USING (trial)
    LEFT JOIN {prefix}_evidence USING (trial, id, candidate)),
{prefix}_predictions AS (
    SELECT trial, id, cuisine,
        arg_min(candidate, label) AS predicted, arg_min(score, label) AS score
    FROM (FROM {prefix}_scores QUALIFY score >= max(score) OVER (PARTITION BY trial, id) - 1e-9)
    GROUP BY trial, id, cuisine)"""


STUDY = f"{PARSED}, {DISPOSITIONS}, {TERM_COUNTS}"

UNTUNED = f"{STUDY}, {build_naive_bayes_ctes('untuned')}"


def measures(prefix: str, pairs_sql: str) -> str:
    """Build the metric CTEs ``<prefix>_classes`` (per class) and ``<prefix>_measures`` (overall).

    ``pairs_sql`` selects (trial, true label, prediction).
    """
    return f"""
{prefix}_pairs(trial, cuisine, predicted) AS ({pairs_sql}),
{prefix}_classes AS (
    SELECT trial, cuisine, n_true, coalesce(guessed, 0) AS n_predicted, n_right,
        coalesce(n_right / guessed, 0) AS precision, n_right / n_true AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        (n_predicted - n_right) / nullif(sum(n_true) OVER (PARTITION BY trial) - n_true, 0) AS fpr
    FROM (SELECT trial, cuisine, count(*) AS n_true,
              count(*) FILTER (cuisine = predicted) AS n_right
          FROM {prefix}_pairs GROUP BY trial, cuisine)
    LEFT JOIN (SELECT trial, predicted AS cuisine, count(*) AS guessed
               FROM {prefix}_pairs GROUP BY trial, predicted) USING (trial, cuisine)),
{prefix}_measures AS (
    SELECT trial, sum(n_true)::BIGINT AS n_pairs, count(*) AS n_classes,
        sum(n_right) / sum(n_true) AS accuracy,
        sum(precision * n_true) / sum(n_true) AS weighted_precision,
        sum(recall * n_true) / sum(n_true) AS weighted_recall,
        sum(f1 * n_true) / sum(n_true) AS weighted_f1,
        sum(fpr * n_true) / sum(n_true) AS weighted_fpr,
        avg(f1) AS macro_f1
    FROM {prefix}_classes GROUP BY trial)"""


def build_metrics_sql(prefix: str) -> str:
    """Build the metric CTEs for the predictions of ``build_naive_bayes_ctes(prefix)``."""
    return measures(
        prefix, f"SELECT trial, cuisine, predicted FROM {prefix}_predictions"
    )


def build_class_report_sql(parsed_cte: str) -> str:
    """Build the query for the untuned model's per-class metrics, given a ``parsed`` CTE."""
    return build_statement(
        parsed_cte,
        DISPOSITIONS,
        TERM_COUNTS,
        build_naive_bayes_ctes("untuned"),
        build_metrics_sql("untuned"),
        """SELECT cuisine, (SELECT count(*) FROM train WHERE train.cuisine = c.cuisine) AS n_train,
            n_true, n_predicted, n_right, precision, recall, f1
        FROM untuned_classes c""",
    )


SCORED_MESSAGES = f"""{PARSED}, {DISPOSITIONS}, {OCCURRENCES},
messages AS (SELECT DISTINCT message_id, recipe_id, sent_at, {TOKENS} AS tokens FROM recipe_feed),
{build_hashes_cte("(SELECT token FROM occurrences UNION ALL SELECT unnest(tokens) FROM messages)")},
{build_naive_bayes_ctes("feed", scoring="SELECT 0, message_id, NULL, tokens FROM messages")},
scored_messages AS (FROM messages JOIN feed_predictions ON id = message_id)"""

_CSV_FIELD = '"(?:[^"]|"")*"|[^,"]*'

VALIDATED_LINES = f"""
split_lines AS (
    SELECT *,
        regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS text,
        list_transform(
            regexp_extract_all(text || ',', '({_CSV_FIELD}),', 1),
            lambda field: nullif(IF(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        ) AS fields,
        list_transform(
            fields[1:2],
            lambda n: IF(regexp_full_match(n, '[+-]?[0-9]+'), try_cast(n AS BIGINT), NULL)
        ) AS numbers
    FROM upload_lines),
checked_lines AS (
    SELECT line_id, file_name, uploaded_at, numbers[1] AS row_index, numbers[2] AS id,
        fields[3] AS cuisine, fields[4] AS ingredients, CASE
            WHEN coalesce(text, '') IN ('', ',id,cuisine,ingredients') THEN 'skipped'
            WHEN NOT regexp_full_match(text || ',', '(?:(?:{_CSV_FIELD}),)+') THEN 'bad_quoting'
            WHEN len(fields) != 4 THEN 'bad_field_count'
            WHEN numbers[1] IS NULL OR numbers[2] IS NULL THEN 'bad_number'
            ELSE 'good' END AS status
    FROM split_lines),
latest_lines AS (
    FROM checked_lines WHERE status = 'good'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY uploaded_at DESC, line_id DESC) = 1)"""
