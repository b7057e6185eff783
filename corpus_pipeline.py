"""The training-corpus pipeline: raw documents in, a cleaned and mixed training set out.

Each stage gets what the stage before kept, as a table in the shared folder, so a stage can be run
again on its own and no lineage builds up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetline.llm.batches import new_name, staged
from fleetline.llm.contamination import remove_contaminated
from fleetline.llm.language_id import fit_languages, identify, language_ranges
from fleetline.llm.mixing import mix_documents
from fleetline.llm.pii import mask_personal_data
from fleetline.llm.simhash import keep_representatives

#: A text whose likeliest language is at least this likely has that language, whatever its label says.
SURE_LANGUAGE_SCORE = 0.9999


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in none of the languages the labelled ones are in, and set right missing and wrong labels.

    Without any labelled text there is nothing to judge by, so all are kept.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    ranges = F.create_map(*[F.lit(x) for item in language_ranges(docs, model).items() for x in item])
    likeliest, score, astray = (new_name(docs, name) for name in ("lang_pred", "score", "astray"))
    scored = identify(docs, model, astray_col=astray, lang_col=likeliest, score_col=score)
    kept = scored.where(F.col(astray) <= ranges[F.col(likeliest)])
    right = F.when(F.col("lang").isNull() | (F.col(score) >= SURE_LANGUAGE_SCORE), F.col(likeliest)).otherwise(F.col("lang"))
    return kept.withColumn("lang", right).select(*docs.columns)


def one_of_each_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    return keep_representatives(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def no_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in every text; ``n_chars`` follows the new text."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def training_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents, and how often each is taken, so that sources meet their target weights."""
    return mix_documents(docs)


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each_copy),
    ("benchmark decontamination", no_benchmark_text),
    ("PII", no_personal_data),
    ("mixing sources to target weights", training_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training set made from the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-').lower()}")
    return STAGES[-1][1](spark, docs, sf_dir)
