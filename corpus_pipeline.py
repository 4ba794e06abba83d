"""Pipeline that turns raw documents into packed training sequences using the :mod:`lotcast.llm` operators.

Each stage takes the session, the previous stage's output and the data directory. Every stage except the last filters
documents without modifying any column. All stages treat null text as empty, process rows with a null id like any other
document, never truncate text, and return empty output for empty input.

:func:`run` restores the session configuration. A stage called directly returns a lazily evaluated DataFrame, so it has
to leave the session configured with the small batch sizes needed for text.
"""

from pyspark.sql import DataFrame, SparkSession

from lotcast.llm.corpus import read_table, small_batches, use_small_batches
from lotcast.llm.decontamination import decontaminate
from lotcast.llm.exact_dedup import drop_exact_duplicates
from lotcast.llm.jobs import fit_corpus_toxicity_model, with_ids_checksum
from lotcast.llm.packing import pack
from lotcast.llm.simhash import drop_near_duplicates
from lotcast.llm.tokens import get_default_tokenizer_path, tokenize
from lotcast.llm.toxicity import drop_toxic
from lotcast.session import staged, temporary_staging


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Duplicates get the same result."""
    use_small_batches(spark)
    return drop_toxic(docs, fit_corpus_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Only one row is kept on ties."""
    use_small_batches(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Only one row is kept on ties."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark in ``sf_dir``. Duplicates get the same result."""
    use_small_batches(spark)
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 1,024-token sequences. Return each chunk's token ids and position."""
    use_small_batches(spark)
    return with_ids_checksum(pack(tokenize(docs, get_default_tokenizer_path())))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with small_batches(spark), temporary_staging(spark):
            docs = staged(stage(spark, docs, sf_dir), keep=True)
    return docs
