"""Scanning texts for leaked credentials, with a random forest removing false findings.

Candidates are token-like strings with digits or an issuer's prefix, and whatever is assigned
to the name of a credential.  Most look alike: commit hashes, checksums, order numbers and file
names are as random as keys.  A forest tells them apart by the length and the character
transitions of the candidate, how much of it common words cover, whether it sits in a path,
and the words next to it.  It learns from labelled findings.  Everything is built from
DataFrame expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.session import materialize
from creditlens.sources.tables import read_table

CREDENTIAL = "password|passwd|pwd|secret|token|api[_ -]?key|access[_ -]?key|private[_ -]?key|credential|bearer"
HARMLESS = "commit|checksum|sha1|sha256|md5|uuid|guid|etag|isbn|order|invoice|version|build|revision|card|phone|serial"
#: Common parts of names, which random strings rarely hold.
WORDS = ("about|after|ation|build|class|config|content|data|default|email|error|example|file|form|from|group|image|"
         "index|info|ing|item|label|level|line|link|list|local|main|message|model|name|null|number|object|page|path|"
         "test|text|that|the|this|time|type|user|value|version|with|word")
#: What is set under a credential's name (groups 1 and 2), or a token with a digit or an issuer's prefix (3).
CANDIDATE = (rf"((?i:{CREDENTIAL})[\"']?[ \t]*[=:][ \t]*[\"']?|(?i:bearer)[ \t]+(?=[^\s\"'<>0-9]*[0-9]))([^\s\"'<>]{{6,}})"
             r"|(?<![A-Za-z0-9+/_-])((?=[A-Za-z+/_-]*+[0-9]|AKIA|ASIA)[A-Za-z0-9+/_-]{12,}=*)")
#: A word as it stands in prose, with a mark that may follow it.
PLAIN_WORD = r"^\p{Lu}?\p{Ll}+[.,;:!?)]*$"
#: Made-up prose after the name of a credential, for the forest to learn from.
PROSE = ("required", "optional", "everything", "missing.", "changed,", "expired", "incorrect", "Forgotten", "whatever", "protected",
         "nothing", "unknown!", "disabled", "necessary", "different", "invalid;")
MARK = "\x01"
NEAR = 40

FEATURES = {
    "f_length": "length(value)",
    "f_transitions": "regexp_count(value, '(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])') / length(value)",
    "f_digits": "regexp_count(value, '[0-9]') / length(value)",
    "f_capitals": "regexp_count(value, '[A-Z]') / length(value)",
    "f_kinds": "size(array_distinct(split(lower(value), ''))) / length(value)",
    "f_words": f"1 - length(regexp_replace(lower(value), '{WORDS}', '')) / length(value)",
    "f_path": "regexp_count(value, '/') + cast(rlike(before, '[./~]$|://[^ ]*$') as int)",
    "f_named": f"cast(rlike(lower(before), '({CREDENTIAL})[^a-z]*$') as int)",
    "f_harmless": f"cast(rlike(lower(concat(before, ' ', after)), '({HARMLESS})') as int)",
    "f_set": "cast(rlike(before, '[=:][ \t]*.?$') as int)",
    "f_issued": "cast(rlike(value, '^(AKIA|ASIA|ghp_|gho_|sk-|sk_live_|xox[a-z]-|AIza|glpat-)') as int)",
}


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of `doc_id`, `text`: doc_id, start (characters from 0), value, before, after, text_key.

    `before` and `after` are up to NEAR characters next to it; `text_key` is a hash of its text.  A
    null text has none.  Rows that share an id and a text are found once each.
    """
    marked = F.regexp_replace(F.translate("text", MARK, " "), CANDIDATE, f"$1{MARK}$2$3{MARK}")
    pieces = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.split(marked, MARK).alias("part"),
                          F.xxhash64("text").alias("text_key")).where("size(part) > 1"))
    near = F.expr(f"""transform(part, (p, i) -> struct(i as turn, length(p) as size,
        if(i % 2 = 1, p, null) as value, if(i % 2 = 1, right(part[i - 1], {NEAR}), null) as before,
        if(i % 2 = 1, left(part[i + 1], {NEAR}), null) as after))""")
    line = Window.partitionBy("doc_id", "text_key").orderBy("turn")
    return (pieces.select("doc_id", "text_key", F.inline(near))
            .withColumn("start", (F.sum("size").over(line) - F.col("size")).cast("long"))
            .where("value <> ''").select("doc_id", "start", "value", "before", "after", "text_key"))


def label_by_format(found: DataFrame) -> DataFrame:
    """Label the findings whose nature is certain (`is_secret` 1.0 or 0.0); drop the rest.

    Keys in an issuer's format and random values set under a credential's name are secret;
    numbers, plain words, and values named as hashes or identifiers or lying in a path, are not.
    """
    has = {name: F.expr(rule) for name, rule in FEATURES.items()}
    random = (has["f_digits"] > 0.1) & (F.length("value") >= 12) & ~F.col("value").rlike("^[0-9-]+$")
    return found.withColumn("is_secret", F.when(
        (has["f_issued"] == 1) | (random & (has["f_named"] == 1) & (has["f_harmless"] == 0)), 1.0).when(
        F.col("value").rlike(f"^[0-9-]+$|{PLAIN_WORD}") | (has["f_harmless"] == 1) | (has["f_path"] > 0), 0.0)).where("is_secret is not null")


def worked_examples(spark: SparkSession, each: int = 40) -> DataFrame:
    """Made-up labelled findings that show the forest what is secret and what is not.

    They make sure that both kinds are known even if the corpus has only one.
    """
    kinds = [("sha1(id)", "token = \"", 1.0), ("substr(md5(id), 1, 18)", "password=", 1.0),
             ("concat('AKIA', upper(substr(md5(id), 1, 16)))", "and the ", 1.0),
             ("substr(base64(sha2(id, 256)), 1, 32)", "api_key: ", 1.0),
             ("sha1(id)", "fixed in commit ", 0.0), ("md5(id)", "checksum ", 0.0),
             ("uuid_text", "uuid ", 0.0), ("lpad(id, 16, '4539')", "paid by card ", 0.0),
             (f"element_at(array{PROSE}, cast(crc32(id) % {len(PROSE)} + 1 as int))", "password: ", 0.0),
             (f"element_at(array{PROSE}, cast(crc32(id) % {len(PROSE)} + 1 as int))", "the token = ", 0.0),
             ("lpad(id, 14, '20240')", "it was ", 0.0), ("concat('data/test_file_', id, '_version')", "see ", 0.0)]
    ids = spark.range(each).select(F.sha2(F.col("id").cast("string"), 256).substr(1, 8).alias("id")).withColumn(
        "uuid_text", F.expr("concat_ws('-', id, substr(md5(id), 1, 4), substr(md5(id), 5, 4), substr(md5(id), 9, 12))"))
    table = F.array(*[F.struct(F.expr(value).alias("value"), F.lit(before).alias("before"),
                               F.lit(" of the").alias("after"), F.lit(label).alias("is_secret"))
                      for value, before, label in kinds])
    return ids.select(F.inline(table))


def train_forest(labelled: DataFrame, trees: int = 20, depth: int = 5, seed: int = 7) -> PipelineModel:
    """Fit the forest on labelled findings: value, before, after, is_secret."""
    rows = labelled.select(*[F.expr(rule).cast("double").alias(name) for name, rule in FEATURES.items()], "is_secret")
    forest = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        RandomForestClassifier(labelCol="is_secret", numTrees=trees, maxDepth=depth, seed=seed),
    ]).fit(rows)
    # A copy has no training summary, which holds the session and cannot be sent to tasks once that has observed metrics.
    return forest.copy()


def judge(found: DataFrame, forest: PipelineModel) -> DataFrame:
    """Add `score`, the forest's probability that a finding is a secret."""
    rows = found.withColumns({name: F.expr(rule).cast("double") for name, rule in FEATURES.items()})
    return (forest.transform(rows).withColumn("score", vector_to_array("probability")[1])
            .select(*found.columns, "score"))


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, sample: int = 2000,
                 least: float = 0.5) -> DataFrame:
    """Secrets in documents (`doc_id`, `text`): doc_id, start, value, before, after, score.

    The forest learns from `labelled` findings; without them, from the findings of certain
    nature with the `sample` smallest hashes of each kind, and from worked examples.
    Findings that score below `least` are dropped as false.
    """
    found = materialize(find_candidates(docs), "candidates")
    if labelled is None:
        by_hash = Window.partitionBy("is_secret").orderBy(F.xxhash64("value", "before"), "value")
        labelled = (label_by_format(found).select("value", "before", "after", "is_secret")
                    .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= sample).drop("place")
                    .unionByName(worked_examples(docs.sparkSession)))
        labelled = materialize(labelled.coalesce(4), "labelled-findings")
    return judge(found, train_forest(labelled)).where(F.col("score") >= least)


def redact_secrets(docs: DataFrame, mask: str = "[removed]") -> DataFrame:
    """Replace every secret found in `text` by `mask`, where it was found; keep all rows and columns.

    The same characters elsewhere in the text stay.  `n_chars`, where present, follows the new text.
    """
    secrets = (scan_secrets(docs).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"))
               .agg(F.sort_array(F.collect_set(F.struct("start", F.length("value").alias("size"))), asc=False).alias("_secrets")))
    # From the last to the first, so that the places of the others hold.
    clean = F.aggregate("_secrets", F.col("text"), lambda text, secret: F.concat(
        F.substring(text, F.lit(1), secret["start"].cast("int")), F.lit(mask),
        F.substring(text, (secret["start"] + secret["size"] + 1).cast("int"), F.length(text))))
    mine = docs["doc_id"].cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_text"))
    out = docs.join(secrets, mine, "left").withColumn(
        "text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(clean))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_secrets").isNull(), F.col("n_chars"))
                             .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def run_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets leaked in any document: where, what and how certain."""
    return (scan_secrets(read_table(spark, root, "documents"))
            .select("doc_id", "start", F.length("value").cast("long").alias("length"), "value", "score"))
