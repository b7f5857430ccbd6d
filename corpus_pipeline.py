"""From raw documents to packed training sequences, in five stages.

Each stage's output is materialized as Parquet in the shared directory, so losing an executor only
recomputes tasks of the current stage.

Every stage but the last returns exactly the ``documents`` columns and drops any others. Nulls in
``text``, ``lang``, ``source`` and ``n_chars`` pass through, long texts are not truncated, and empty
input produces empty output. From the second stage on, rows with a null ``doc_id`` are dropped and
the rest are deduplicated by ``doc_id``; see ``reviewflow.llm.corpus.deduplicate_by_id``.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from reviewflow.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table, deduplicate_by_id
from reviewflow.llm.decontamination import find_contamination
from reviewflow.llm.minhash_join import cluster_by_jaccard
from reviewflow.llm.queries import TOXICITY_THRESHOLD, pack_for_training, toxicity_model
from reviewflow.llm.substring_dedup import remove_duplicate_substrings
from reviewflow.llm.toxicity import toxicity_score
from reviewflow.operators.scaling import ensure_parallelism, anti_join_ids
from reviewflow.reporting import log_report, enable_reports
from reviewflow.session import build_session
from reviewflow.sources.scratch import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Empty texts are kept. The score depends only on the text, so duplicates get the same result.
    """
    score = toxicity_score(toxicity_model(spark, sf_dir))
    return ensure_parallelism(docs.select(*DOCUMENT_COLUMNS)).where(
        score < TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates, and all empty texts."""
    clusters = cluster_by_jaccard(ensure_parallelism(docs), count_links=False)
    return _exclude_docs(docs, clusters.where(col("doc_id") != col("class_id")))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of every passage of 20 words or more.

    ``n_chars`` is recomputed for modified texts. Documents that lose all their words are dropped;
    those that had none to begin with are kept.
    """
    cleaned = remove_duplicate_substrings(
        ensure_parallelism(docs), carry=("lang", "source", "n_chars")
    )
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    retained_docs = cleaned.where(is_unchanged | (col("n_removed") < col("n_words")))
    return retained_docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``. Empty texts are kept."""
    return _exclude_docs(
        docs, find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed document chunks with their token ids. Empty text yields only the EOS token."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, logging the row count after each."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        df = stage(apply_stage(spark, df, sf_dir))
        log_report(f"Rows after {name}", df.groupBy().count())
    return df


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    options = parser.parse_args()
    enable_reports()
    run(build_session(), options.data_dir).write.parquet(options.output_dir)


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    unique_docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS), "doc_id")
    return anti_join_ids(unique_docs, stage(excluded_docs.select("doc_id").distinct()))


if __name__ == "__main__":
    main()
