"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. All
stages except the last preserve their input columns, including extra ones, and all handle empty
input. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from haulcast.llm.decontamination import remove_contaminated
from haulcast.llm.language import filter_languages, train_language_model
from haulcast.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from haulcast.llm.packing import pack_documents
from haulcast.llm.pii import redact_pii, train_pii_tagger
from haulcast.llm.pii_examples import bootstrap_examples
from haulcast.llm.queries import load_bpe_vocabulary, read_table
from haulcast.sources.scratch import Scratch


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or whose top language is under 50% probable.

    Texts that fit even their top language poorly, such as gibberish, are also dropped. The model
    is trained on rows with a `lang` label and applied to all rows. If no row is labeled, every
    text containing a letter is kept. Duplicate rows are either all kept or all dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return filter_languages(docs, model)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest `doc_id` per group.

    Rows with no words or no id are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`, preserving all rows and nulls."""
    redacted_df = redact_pii(docs, train_pii_tagger(bootstrap_examples(docs)))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack texts into rows of up to 1,024 token ids. Null or empty text yields only the EOS id."""
    return pack_documents(docs, load_bpe_vocabulary(), capacity=1024)


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is checkpointed as Parquet under `spark.checkpoint.dir` and deleted once
    the next stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        with scratch:
            next_scratch = Scratch(spark)
            docs = next_scratch.keep(stage(spark, docs, sf_dir))
        scratch = next_scratch
    return docs
