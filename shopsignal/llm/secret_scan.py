"""Secret detection in text, using a random forest to filter out false positives.

A high-recall regex extracts every long token and assigned value as a candidate. The forest, trained on
labelled findings, scores each candidate by its length, character class transitions, dictionary word
coverage, path and surrounding words. Everything, including the trees, is expressed with built-in SQL
functions, so no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.errors import MissingLabelError
from shopsignal.functions.columns import prevent_filter_pushdown
from shopsignal.llm.sampling import hash_sample
from shopsignal.llm.texts import id_column, text_column
from shopsignal.model.forest import Forest, compile_forest_expression
from shopsignal.model.registry import extract_forest
from shopsignal.sources.workspace import Scratch

MAX_TRAINING_ROWS = 50_000
CONTEXT_CHARS = 40

# Input columns from which a finding's features are computed.
FINDING_COLUMNS = ("path", "before", "candidate", "after")

# Words that are common in identifiers and placeholders but unlikely in random strings.
DICTIONARY = """
access account admin api application auth base buffer build cache change class client code com config connection
content context controller create data default demo dummy element env error event example factory fake false field
file function get handler here host http image index insert instance item key lib list local login manager message
method model module name new none null number object option pass password path placeholder private project property
provider public redacted replace request resource response result sample secret server service session set source src
string system test text the this time todo token true type update user usr value var version view with word xxx your
""".split()

# Prefixes of JWTs and of keys for widely used services.
_KEY_PREFIX = r"^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|eyJ|-----BEGIN)"
_SECRET_WORDS = r"(?i)secret|token|passw(?:or)?d|pwd|credential|bearer|auth|key"
_NON_SECRET_WORDS = r"(?i)\b(?:sha\d*|md5|hash|checksum|digest|commit|rev|etag|uuid|version|example|sample|dummy)\b|_id\b"
_TEST_PATH = r"(?i)(?:^|[^a-z])(?:tests?|spec|fixtures?|examples?|samples?|mocks?|docs?|vendor|lock)(?:[^a-z]|$)"
_CONFIG_PATH = r"(?i)(?:^|[^a-z])(?:env|conf(?:ig)?|settings|secrets?|credentials|ya?ml|ini|properties)(?:[^a-z]|$)"

_ASSIGNMENT = r"""[=:][ \t]{0,4}+["']?+"""
_CANDIDATE = "|".join(
    (
        rf"""{_ASSIGNMENT}(?!//)[^\s"'`,;]{{8,}}+""",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+(?:={1,2}+(?!\S))?",
    )
)


@dataclass(frozen=True)
class SecretClassifier:
    """A random forest trained on `build_finding_features`, with the dictionary used during training."""

    forest: Forest
    dictionary: Sequence[str]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = DICTIONARY,
        max_rows: int = MAX_TRAINING_ROWS,
        num_trees: int = 24,
        max_depth: int = 8,
    ) -> "SecretClassifier":
        """Fit on a hash-based sample of at most `max_rows` findings, using `FINDING_COLUMNS` and the `is_secret` label.

        Findings with a null label are ignored, and null text is treated as empty. Both classes must be present.
        """
        spark = findings.sparkSession
        features = build_finding_features(dictionary)
        labelled = findings.filter(F.isnotnull("is_secret")).select(
            *FINDING_COLUMNS, "is_secret"
        )
        sample = hash_sample(labelled, max_rows, *labelled.columns)
        with Scratch(spark) as scratch:
            training_data = sample.withColumns(features).select(
                *features, F.col("is_secret").cast("int").alias("label")
            )
            training_data = scratch.store(training_data)
            if training_data.select("label").distinct().count() < 2:
                raise MissingLabelError(
                    "the labelled findings must hold both secrets and false alarms"
                )
            forest = RandomForestClassifier(
                numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=0
            )
            model = Pipeline(
                stages=[
                    VectorAssembler(inputCols=[*features], outputCol="features"),
                    forest,
                ]
            ).fit(training_data)
        return cls(extract_forest(spark, model), dictionary)

    def judge(self, findings: DataFrame) -> DataFrame:
        """Score findings, adding `probability` and an `is_secret` flag for probabilities of at least 0.5."""
        features = build_finding_features(self.dictionary)
        finding = F.struct(*findings.drop("probability", "is_secret").columns).alias(
            "finding"
        )
        featurized = findings.select(
            finding, *(feature.alias(name) for name, feature in features.items())
        )
        probability = prevent_filter_pushdown(
            compile_forest_expression(self.forest, [*features])
        ).alias("probability")
        return featurized.select("finding.*", probability).withColumn(
            "is_secret", F.col("probability") >= 0.5
        )


def scan_secrets(
    documents: DataFrame, classifier: SecretClassifier, path_column: str = "source"
) -> DataFrame:
    """Return the candidates from `find_candidates` that are classified as secrets, with their `probability`."""
    return (
        classifier.judge(find_candidates(documents, path_column))
        .filter("is_secret")
        .drop("is_secret")
    )


def find_candidates(documents: DataFrame, path_column: str = "source") -> DataFrame:
    """Return one row per candidate with `doc_id`, `start`, `end` and the `FINDING_COLUMNS`.

    Offsets are in code points, with an exclusive end. `path_column` names the column holding each text's source.
    Null or empty text has no candidates, and candidates from duplicate rows are deduplicated. Only the
    candidates are shuffled.
    """
    texts = documents.select(
        id_column(), F.col(path_column).cast("string").alias("path"), text_column()
    )
    gaps = F.split("text", _CANDIDATE)
    matches = F.regexp_extract_all("text", F.lit(_CANDIDATE), 0)
    segments = texts.filter(F.col("text").rlike(_CANDIDATE)).select(
        prevent_filter_pushdown(F.struct("doc_id", "path", F.xxhash64("text"))).alias(
            "document"
        ),
        F.arrays_zip(gaps.alias("gap"), matches.alias("match")).alias("pieces"),
    )
    # Each segment pairs a gap (unmatched text) with the match that follows it. The last gap has no match.
    match = F.col("piece.match")
    gap = F.col("piece.gap")
    segments = segments.select(
        "document", F.posexplode("pieces").alias("place", "piece")
    ).select(
        "document",
        "place",
        F.regexp_replace(match, f"^{_ASSIGNMENT}", "").alias("candidate"),
        F.right(
            F.concat(gap, F.regexp_extract(match, f"^{_ASSIGNMENT}", 0)),
            F.lit(CONTEXT_CHARS),
        ).alias("before"),
        F.left(gap, F.lit(CONTEXT_CHARS)).alias("opening"),
        (F.length(gap) + F.length(match)).alias("length"),
    )
    document_window = Window.partitionBy("document").orderBy("place")
    end = F.sum("length").over(document_window)
    # A long identifier is itself a candidate, but must still appear in the context of the value assigned to it.
    previous_context = F.lag(F.concat("before", "candidate"), default="").over(
        document_window
    )
    candidates = (
        segments.repartition("document")
        .distinct()
        .select(
            "document.doc_id",
            (end - F.length("candidate")).alias("start"),
            end.alias("end"),
            "document.path",
            F.right(F.concat(previous_context, "before"), F.lit(CONTEXT_CHARS)).alias(
                "before"
            ),
            "candidate",
            F.lead("opening").over(document_window).alias("after"),
        )
    )
    return candidates.filter(F.isnotnull("candidate"))


def build_finding_features(dictionary: Sequence[str] = DICTIONARY) -> dict[str, Column]:
    """Build the classifier's feature columns, cast to double and keyed by feature name."""
    path, before, candidate, after = (
        F.coalesce(name, F.lit("")) for name in FINDING_COLUMNS
    )
    length = F.greatest(F.length(candidate), F.lit(1))
    dictionary_pattern = "|".join(
        rf"\Q{word}\E" for word in sorted(dictionary, key=len, reverse=True)
    )
    preceding_word = F.regexp_extract(before, r"(\w+)\W{0,8}$", 1)

    def compute_match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(candidate, pattern, "")) / length

    features = {
        "length": length,
        "transition_rate": (
            F.regexp_count(candidate, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")) - 1
        )
        / length,
        "repeat_rate": compute_match_ratio(r"(.)(?=\1)"),
        "digit_share": compute_match_ratio("[0-9]"),
        "dictionary_coverage": compute_match_ratio(f"(?i){dictionary_pattern}"),
        "key_prefix": candidate.rlike(_KEY_PREFIX),
        "test_path": path.rlike(_TEST_PATH),
        "settings_path": path.rlike(_CONFIG_PATH),
        "assigned": before.rlike(f"{_ASSIGNMENT}$"),
        "named_as_secret": preceding_word.rlike(_SECRET_WORDS),
        "secret_words": F.regexp_count(before, F.lit(_SECRET_WORDS)),
        "harmless_words": F.regexp_count(
            F.concat_ws(" ", before, after), F.lit(_NON_SECRET_WORDS)
        ),
    }
    return {name: feature.cast("double") for name, feature in features.items()}
