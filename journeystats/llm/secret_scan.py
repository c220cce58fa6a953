"""Credentials left in texts: candidates by pattern, false positives removed by a random forest.

A candidate is a long run of characters that keys and tokens consist of, or any value
assigned to a name such as "password", however short and whatever its signs. The forest
judges it by its length, the changes between letters, digits and other signs, how much
of it common words cover, the path it stands in and the words before it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before a candidate in which its name is looked for.
CONTEXT_CHARS = 40
#: Common words in identifiers, file names and placeholders.
DICTIONARY = (
    "access address admin application backup build cache class client code com config connection content controller customer data "
    "database default delete demo document domain download dummy email error example file filter function group handler http https "
    "image index input insert install instance item library local localhost login mail manager message method model module name null "
    "number object order output package page param parameter path placeholder process product project property public query record "
    "release report request resource response result sample script server service session setting source string style system table "
    "template test text time title type update upload user value version view window www"
).split()
#: Words before a credential, and words before other long identifiers.
CREDENTIAL_WORDS = r"(?i)(token|secret|password|passwd|pwd|api.?key|access.?key|private.?key|credential|auth|bearer)"
#: A run of the characters of keys, tokens and addresses, with base-64 padding.
LONG_RUN = r"(?<![A-Za-z0-9+/_.@\-])[A-Za-z0-9+/_.@\-]{16,}+={0,2}"
#: Where a value begins that is assigned to a credential's name. The first part is there for speed.
ASSIGNED = (
    r"(?<=[:=>][ \t]{0,3}[\"'`]?)"
    rf"(?<=(?:{CREDENTIAL_WORDS})[\w\-]{{0,16}}[\"'`\]]{{0,2}}(?:[ \t]{{0,3}}[:=]{{1,2}}>?[ \t]{{0,3}}[\"'`]?|>))"
)
#: A value up to its closing quote; or else up to white space, a closing tag or the next assignment, without closing punctuation.
#: Calls and look-ups are code and no values.
VALUE = (
    r"(?:(?<=\")[^\s\"]+|(?<=')[^\s']+|(?<=`)[^\s`]+"
    r"|(?<![\"'`])(?![\w.]{1,60}[(\[][\"')])[^\s\"'`:=<>]\S*?(?=[,;.)\]}>\"'`]{0,3}(?:\s|\z)|[,;&][\w ]{1,40}[:=]|</))"
)
CANDIDATE = f"{ASSIGNED}{VALUE}|{LONG_RUN}"
#: Values that stand for a credential without being one: empty values, masks and references to variables.
PLACEHOLDER = r"^((?i:null|none|nil|true|false|undefined|required|optional|redacted|change.?me|your.*)|[*x.]+|\$\{?[A-Z_]+\}?)$"
OTHER_WORDS = r"(?i)(sha\d*|md5|commit|revision|checksum|digest|hash|etag|uuid|guid|isbn|card|order|invoice|phone|e-?mail)"
#: How issuers begin their keys: cloud, code hosting, payment, chat and signed web tokens.
ISSUED = r"^((AKIA|ASIA)[A-Z0-9]{16}$|gh[pousr]_|github_pat_|glpat-|sk_live_|rk_live_|xox[abprs]-|AIza|eyJ[A-Za-z0-9_-]+\.eyJ)"
#: Paths that hold tests and examples.
SAMPLE_PATHS = r"(?i)(test|spec|example|sample|fixture|mock|doc)"

FEATURES = [
    "length", "changes", "digits", "capitals", "signs", "distinct", "words_cover", "is_hex", "is_address", "in_path", "sample_path",
    "credential_word", "other_word", "assigned", "quoted",
]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """One row for each candidate in the whole text: ``doc_id``, ``place`` (its number in the text), ``candidate`` and features.

    A null text has none. ``path_col`` names where the text comes from, if that is known.
    """
    text = F.col(text_col)
    path = F.coalesce(F.col(path_col).cast("string"), F.lit("")) if path_col else F.lit("")
    rows = docs.where(text.rlike(CANDIDATE)).select(
        F.col(id_col).alias("doc_id"), path.alias("path"),
        F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("candidates"), F.split(text, CANDIDATE).alias("between"),
    )
    # The words before a candidate are in the text since the last one, or are that one: a long name is a candidate itself.
    last = F.concat(F.array(F.lit("")), F.col("candidates"))
    found = F.arrays_zip(F.col("candidates"), F.col("between"), last.alias("last"))
    rows = rows.select("doc_id", "path", F.posexplode(found).alias("place", "match"))
    before = F.right(F.concat("match.last", "match.between"), F.lit(CONTEXT_CHARS))
    rows = rows.select("doc_id", "path", "place", F.col("match")["candidates"].alias("candidate"), before.alias("before"))
    rows = rows.where("candidate is not null")
    word = F.col("candidate")

    def count(pattern: str) -> Column:
        return F.regexp_count(word, F.lit(pattern)).cast("double")

    size = F.length(word).cast("double")
    bare = F.regexp_replace(word, f"(?i)({'|'.join(sorted(DICTIONARY, key=len, reverse=True))})", "")
    features = {
        "length": size,
        "changes": (count(r"(?<=[a-z])[^a-z]") + count(r"(?<=[A-Z])[^A-Z]") + count(r"(?<=[0-9])[^0-9]")) / size,
        "digits": count("[0-9]") / size,
        "capitals": count("[A-Z]") / size,
        "signs": count("[^A-Za-z0-9]") / size,
        "distinct": F.size(F.array_distinct(F.split(word, ""))) / size,
        "words_cover": 1 - F.length(bare) / size,
        "is_hex": word.rlike("^[0-9a-fA-F]+$").cast("double"),
        "is_address": word.rlike(r"@|^www\.|^[0-9.]+$|\.(com|org|net|html?|json|txt|py|js)$").cast("double"),
        "in_path": (word.contains("/") | F.col("before").rlike(r"[/\\:]$")).cast("double"),
        "sample_path": F.col("path").rlike(SAMPLE_PATHS).cast("double"),
        "credential_word": F.col("before").rlike(CREDENTIAL_WORDS).cast("double"),
        "other_word": F.col("before").rlike(OTHER_WORDS).cast("double"),
        "assigned": F.col("before").rlike(r"[:=>]\s*[\"'`]?$").cast("double"),
        "quoted": F.col("before").rlike(r"[\"'`]$").cast("double"),
    }
    return rows.select("doc_id", "place", "candidate", *(c.alias(n) for n, c in features.items()))


def fit_filter(findings: DataFrame, max_findings: int = 20_000, trees: int = 30, seed: int = 5) -> PipelineModel:
    """Fit the forest on labelled findings: candidates with their features and a boolean ``is_secret``.

    At most about ``max_findings`` secrets and as many others are used, chosen by a hash of
    the candidate, so that secrets are not lost where they are rare.
    """
    sizes = {r["is_secret"]: r["n"] for r in findings.groupBy("is_secret").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("is_secret"), max_findings / sizes.get(True, 1)).otherwise(max_findings / sizes.get(False, 1))
    sample = findings.where(F.pmod(F.xxhash64("candidate"), F.lit(1 << 20)) < share * (1 << 20))
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=8, seed=seed)
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]
    return Pipeline(stages=stages).fit(sample.withColumn("label", F.col("is_secret").cast("double")))


def scan(candidates: DataFrame, model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``place``, ``candidate``, ``probability`` and ``is_secret`` for every candidate."""
    judged = model.transform(candidates).withColumn("chance", vector_to_array("probability")[1])
    return judged.select("doc_id", "place", "candidate", F.col("chance").alias("probability"), (F.col("chance") >= threshold).alias("is_secret"))


def clear_cases(candidates: DataFrame) -> DataFrame:
    """Candidates that need no judgement, as labelled findings for a corpus nobody has reviewed yet.

    A random-looking value assigned to a credential's name is a secret, as is one that
    begins like an issuer's keys. Addresses, numbers and runs of letters or common words are not,
nor are placeholders in the place of a credential.
    """
    random = (F.col("digits") > 0.1) & (F.col("changes") > 0.15) & (F.col("words_cover") < 0.3) & (F.col("is_address") == 0)
    secret = random & (F.col("credential_word") == 1) & (F.col("assigned") == 1) | F.col("candidate").rlike(ISSUED)
    secret = secret & (F.col("sample_path") == 0)
    other = (F.col("is_address") == 1) | (F.col("digits") == 1) | (F.col("digits") == 0) | (F.col("words_cover") > 0.6)
    placeholder = (F.col("assigned") == 1) & (F.col("candidate").rlike(PLACEHOLDER) | (F.col("words_cover") > 0.6))
    other = other & (F.col("credential_word") == 0) | placeholder
    return candidates.withColumn("is_secret", F.when(secret, True).when(other, False)).where("is_secret is not null")
