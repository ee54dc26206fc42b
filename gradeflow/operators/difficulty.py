"""Subject difficulty from syllabus words with a linear SVM (MLlib).

Labelled words train a linear support vector classifier over bag-of-words
counts (lower-cased tokens of two or more word characters). A syllabus
subject's score is the number of words of its section, repeats counted, that
the model labels difficult when the word alone is the document.

Scale notes. Training and evaluation are MLlib jobs over DataFrames. Scoring
never sends sections through Python: words are counted per section, the
distinct words are classified once by the fitted pipeline, and the labels are
joined back to the per-section counts. Only words labelled difficult are joined,
so common plain words, which occur in almost every section, stay out of the
shuffle.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gradeflow import policy
from gradeflow.functions import strip
from gradeflow.functions.text import WS
from gradeflow.session import shared_dir

log = logging.getLogger(__name__)

# Tokens: maximal runs of two or more word characters, after lower-casing.
TOKEN = r"[\p{L}\p{N}_]{2,}"
SEED = 42
TRAIN_FRACTION = 0.8
ROWS_PER_TRAINING_PARTITION = 100_000


# ------------------------------------------------------------ labelled terms


def _validity(terms: DataFrame):
    word = strip(F.col("text"))
    reason = (
        F.when(F.col("text").isNull(), F.lit("null_text"))
        .when(word == "", F.lit("empty_text"))
        .when(F.col("label").isNull(), F.lit("null_label"))
        .when(~F.col("label").isin(0, 1), F.lit("bad_label"))
    )
    return word, reason


def valid_terms(terms: DataFrame) -> DataFrame:
    """Rows with text and a 0/1 label; adds ``word`` (stripped, lower-cased)."""
    word, reason = _validity(terms)
    return terms.filter(reason.isNull()).withColumn("word", F.lower(word))


def invalid_terms(terms: DataFrame) -> DataFrame:
    """Quarantine: rows that cannot be used for training, with a reason."""
    _, reason = _validity(terms)
    return terms.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def clean_terms(terms: DataFrame) -> DataFrame:
    """Count of each (word, label) over valid rows; repeats are counted."""
    return valid_terms(terms).groupBy("word", "label").agg(F.count(F.lit(1)).alias("n"))


def check_terms(terms: DataFrame) -> dict:
    """Fail unless valid rows remain and both labels are present.

    Returns the row count per label (a two-entry summary).
    """
    counts = {r["label"]: r["n"] for r in valid_terms(terms).groupBy("label").count().withColumnRenamed("count", "n").collect()}
    if not counts:
        raise ValueError("no valid labelled terms")
    missing = [label for label in (0, 1) if label not in counts]
    if missing:
        raise ValueError(f"labelled terms lack label(s) {missing}")
    return counts


def _tokens(text):
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)


def term_counts(terms: DataFrame) -> DataFrame:
    """Vocabulary of all rows with text: documents and occurrences per token."""
    docs = terms.filter(F.col("text").isNotNull()).select(_tokens(F.col("text")).alias("tokens"))
    per_doc = docs.select("tokens", F.explode(F.array_distinct("tokens")).alias("token")).select(
        "token", F.size(F.filter("tokens", lambda t: t == F.col("token"))).alias("occ")
    )
    return per_doc.groupBy("token").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("occ").cast("long")).alias("n_occurrences")
    )


# ------------------------------------------------------------ model


class DifficultyModel:
    """A fitted tokenizer + vocabulary + linear SVM, with its split sizes."""

    def __init__(self, pipeline: PipelineModel, train: DataFrame, test: DataFrame, n_train: int):
        self.pipeline = pipeline
        self.train = train
        self.test = test
        self.n_train = n_train

    @property
    def vocabulary(self) -> list[str]:
        return self.pipeline.stages[1].vocabulary

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``predicted`` (0/1) for each document in ``text_col``."""
        staged = docs.withColumnRenamed(text_col, "__doc") if text_col != "__doc" else docs
        out = self.pipeline.transform(staged)
        out = out.withColumn("predicted", F.col("prediction").cast("int"))
        out = out.drop("tokens", "features", "rawPrediction", "prediction")
        return out.withColumnRenamed("__doc", text_col) if text_col != "__doc" else out

    @classmethod
    def load(cls, path: str) -> DifficultyModel:
        """A saved model, ready to score; it has no training or hold-out rows."""
        return cls(PipelineModel.load(path), None, None, 0)

    def save(self, path: str) -> None:
        """Save the fitted pipeline (tokenizer, vocabulary and SVM) to a new location.

        An existing path is refused rather than replaced: each trained model is
        kept as its own version.
        """
        self.pipeline.write().save(path)


class WordWeights:
    """A trained model as a table: the weight of every token, and the intercept as the weight of NULL.

    It labels texts as the pipeline does, by a join with the weights, and is
    loaded without any machine-learning code.
    """

    def __init__(self, weights: DataFrame):
        self.weights = weights

    @classmethod
    def of(cls, spark: SparkSession, model: DifficultyModel) -> WordWeights:
        svm = model.pipeline.stages[2]
        rows = [(None, float(svm.intercept)), *zip(model.vocabulary, map(float, svm.coefficients.toArray()))]
        return cls(spark.createDataFrame(rows, "token string, weight double"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordWeights:
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        self.weights.write.mode("errorifexists").parquet(path)

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``predicted`` (0/1) for each distinct text in ``text_col``."""
        intercept = self.weights.filter("token is null").first()["weight"]
        texts = docs.select(text_col).distinct()
        tokens = texts.select(text_col, F.explode(_tokens(F.col(text_col))).alias("token"))
        margins = tokens.join(self.weights, "token").groupBy(text_col).agg(F.sum("weight").alias("margin"))
        judged = texts.join(margins, text_col, "left")
        return judged.select(text_col, (F.coalesce("margin", F.lit(0.0)) + intercept > 0).cast("int").alias("predicted"))


def train_difficulty_model(terms: DataFrame, seed: int = SEED, max_iter: int = 100) -> DifficultyModel:
    """Fit the word-difficulty classifier.

    The vocabulary is fitted on all valid rows, then a seeded 80/20 random
    split of rows gives the training rows; repeated words fall on both sides.
    The SVM minimises mean hinge loss + regParam/2 ||w||^2 with regParam =
    1/n_train, the objective of a C = 1 soft-margin SVM, on raw counts. A solver
    that is still improving after ``max_iter`` passes is reported in the log.
    """
    valid = valid_terms(terms).select(F.col("text").alias("__doc"), F.col("label").cast("double").alias("label"))
    tokenizer = RegexTokenizer(inputCol="__doc", outputCol="tokens", pattern=TOKEN, gaps=False, toLowercase=True, minTokenLength=1)
    tokenized = tokenizer.transform(valid)
    # No cap on the vocabulary: every token of a valid row gets a weight.
    n_tokens = tokenized.select(F.explode("tokens")).distinct().count()
    vectorizer = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=max(1, n_tokens), minDF=1.0).fit(
        tokenized
    )
    train, test = valid.randomSplit([TRAIN_FRACTION, 1 - TRAIN_FRACTION], seed=seed)
    # Identical training rows are merged into one weighted row. LinearSVC
    # divides the weighted hinge loss by the weight sum, so the objective is
    # exactly that of the unmerged rows, while every solver pass reads only
    # the distinct (text, label) pairs, however often a word repeats.
    weighted = train.groupBy("__doc", "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    stats = weighted.agg(F.count(F.lit(1)).alias("rows"), F.sum("weight").alias("n")).first()
    n_train = stats["n"] or 0
    # Each solver pass is one Spark job over these rows: size the partitions by
    # row count, so small vocabularies do not pay for many near-empty tasks.
    n_parts = max(1, -(-stats["rows"] // ROWS_PER_TRAINING_PARTITION))
    features = (
        vectorizer.transform(tokenizer.transform(weighted.repartition(n_parts)))
        .select("features", "label", "weight")
        .cache()
    )
    svm = LinearSVC(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        regParam=1.0 / max(1.0, n_train),
        standardization=False,
        maxIter=max_iter,
    ).fit(features)
    features.unpersist()
    if svm.hasSummary and svm.summary().totalIterations >= max_iter:
        log.warning("the difficulty model was still improving after %d passes; raise max_iter", max_iter)
    return DifficultyModel(PipelineModel(stages=[tokenizer, vectorizer, svm]), train, test, int(n_train))


def vocabulary_predictions(model: DifficultyModel, terms: DataFrame) -> DataFrame:
    """Label the model gives each vocabulary token as a one-token document."""
    vocab = term_counts(valid_terms(terms)).select("token")
    return model.predict(vocab.withColumn("__doc", F.col("token")), text_col="__doc").select("token", "predicted")


def evaluate_model(model: DifficultyModel) -> DataFrame:
    """One row: training and hold-out sizes and hold-out accuracy."""
    scored = model.predict(model.test, text_col="__doc")
    return scored.agg(
        F.lit(model.n_train).cast("long").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("predicted") == F.col("label").cast("int")).cast("double")).alias("accuracy"),
    )


# ------------------------------------------------------------ scoring


def _words(section):
    """Words of a section: every literal ``Module`` becomes a space, also inside a word, then whitespace splits."""
    words = F.split(F.replace(section, F.lit(policy.MODULE_WORD), F.lit(" ")), f"{WS}+", -1)
    return F.filter(words, lambda word: word != "")


def section_words(sections: DataFrame) -> DataFrame:
    """Per (syllabus_id, subject_code, word): occurrences in the section."""
    return (
        sections.select("syllabus_id", "subject_code", F.explode(_words(F.col("section"))).alias("word"))
        .groupBy("syllabus_id", "subject_code", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def score_difficulty(subjects: DataFrame, model: DifficultyModel | WordWeights) -> DataFrame:
    """Add ``word_count`` and ``score`` (words labelled difficult) per subject.

    The subjects are stored once in the checkpoint folder, so that the word
    list, the counts and the result do not each parse the syllabi again.
    """
    shared_dir(subjects.sparkSession)
    subjects = subjects.checkpoint()
    counts = section_words(subjects)
    labels = model.predict(counts.select(F.col("word").alias("__doc")).distinct(), text_col="__doc")
    difficult = labels.filter("predicted = 1").select(F.col("__doc").alias("word"))
    scored = counts.join(difficult, "word").groupBy("syllabus_id", "subject_code").agg(F.sum("n").alias("score"))
    return subjects.join(scored, ["syllabus_id", "subject_code"], "left").withColumns(
        {
            "word_count": F.coalesce(F.size(_words(F.col("section"))), F.lit(0)).cast("long"),
            "score": F.coalesce(F.col("score"), F.lit(0)).cast("long"),
        }
    )


def rank_difficulty(scored: DataFrame) -> DataFrame:
    """Rank 1..n within (syllabus, semester): higher score first, ties in mention order.

    The window is partitioned by one syllabus semester, bounded by the
    subjects of one document.
    """
    order = Window.partitionBy("syllabus_id", "semester").orderBy(F.desc("score"), F.asc("mention_pos"))
    return scored.withColumn("rank", F.row_number().over(order).cast("int"))


def difficulty_summary(ranked: DataFrame, syllabi: DataFrame) -> DataFrame:
    """Per syllabus and semester 3..8: hardest, easiest and the ranked list.

    Semesters without subjects get code ``""``, name ``Unknown`` and an empty
    list. The scaffold of (syllabus, semester) pairs is generated per syllabus
    row, not by a cross join.
    """
    lists = ranked.groupBy("syllabus_id", "semester").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("subject_code").alias("code"), F.col("title").alias("name")))).alias(
            "_sorted"
        )
    )
    scaffold = syllabi.select(
        "syllabus_id", F.explode(F.array(*[F.lit(s) for s in policy.SYLLABUS_SEMESTERS])).alias("semester")
    ).distinct()
    empty = F.array().cast("array<struct<rank:int,code:string,name:string>>")
    subjects = F.transform(
        F.coalesce(F.col("_sorted"), empty),
        lambda s: F.struct(s["code"].alias("code"), s["name"].alias("name"), s["rank"].alias("rank")),
    )
    first = F.get(F.col("subjects"), 0)
    last = F.get(F.col("subjects"), F.size("subjects") - 1)
    return (
        scaffold.join(lists, ["syllabus_id", "semester"], "left")
        .withColumn("subjects", subjects)
        .select(
            "syllabus_id",
            "semester",
            F.coalesce(first["code"], F.lit("")).alias("most_code"),
            F.coalesce(first["name"], F.lit("Unknown")).alias("most_name"),
            F.coalesce(last["code"], F.lit("")).alias("least_code"),
            F.coalesce(last["name"], F.lit("Unknown")).alias("least_name"),
            "subjects",
        )
    )


def pending_analyses(syllabi: DataFrame, runs: DataFrame) -> DataFrame:
    """Every syllabus and semester 3..8 without a saved analysis."""
    semesters = F.explode(F.array(*[F.lit(s) for s in policy.SYLLABUS_SEMESTERS])).alias("semester")
    return syllabi.select("syllabus_id", semesters).distinct().join(runs, ["syllabus_id", "semester"], "left_anti")


def stored_difficulty(runs: DataFrame) -> DataFrame:
    """The newest saved analysis per (syllabus, semester): greatest run, then id."""
    fields = ["analysis_id", "run_id", "most_code", "most_name", "least_code", "least_name", "subjects"]
    return (
        runs.groupBy("syllabus_id", "semester")
        .agg(
            F.max_by(F.struct(*fields), F.struct("run_id", "analysis_id")).alias("w"),
            F.count(F.lit(1)).alias("n_analyses"),
        )
        .select("syllabus_id", "semester", *[F.col(f"w.{f}").alias(f) for f in fields], "n_analyses")
    )
