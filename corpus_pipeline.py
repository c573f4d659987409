"""Four-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Documents are checkpointed as Parquet in shared storage between stages, so losing an executor only
requires rerunning its active tasks. Every stage handles texts of any length without truncation,
passes extra columns through regardless of their names, and returns empty output for empty input.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.frames import read_table, configure_arrow_batches
from cuadre.llm.language_id import fit_on_training_fold, validate_languages
from cuadre.llm.packing import packing_plan, training_sequences
from cuadre.llm.pseudonyms import SECRET_CONFIG_KEY, pseudonymised_text, get_session_key
from cuadre.llm.text_duplicates import split_near_duplicates
from cuadre.session import build_session
from cuadre.sources.scratch import materialize, create_scratch_folder, scratch_scope

# Callback for the rows a stage drops: ``doc_id``, ``reason`` and, for duplicates, ``kept_id``.
DroppedRowsLogger = Callable[[DataFrame], None]


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    log: DroppedRowsLogger | None = None,
) -> DataFrame:
    """Drop documents that match none of the corpus languages, or more than one.

    Null and empty texts are dropped. Duplicate rows get the same result, and a tie between labels
    does not drop a row. With no ``lang`` labels to train on, only texts with no letters are dropped.
    """
    configure_arrow_batches(spark)
    has_labels = "lang" in map(str.lower, docs.columns)
    labelled_df = (
        docs if has_labels else docs.withColumn("lang", F.lit(None).cast("string"))
    )
    validated_df = validate_languages(docs, fit_on_training_fold(labelled_df))
    if log:
        validated_df = materialize(validated_df)
        log(
            validated_df.dropna(subset="reason").select(
                "row.doc_id", "reason", F.lit(None)
            )
        )
    return validated_df.filter(F.isnull("reason")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    log: DroppedRowsLogger | None = None,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Rows sharing an id are reduced to one. Null or empty texts and null ids are not clustered.
    """
    configure_arrow_batches(spark)
    deduplicated_df, duplicates_df = split_near_duplicates(docs)
    if log:
        reason = F.when(F.col("kept"), "repeated_id").otherwise("near_duplicate")
        log(duplicates_df.select("doc_id", reason, "class_id"))
    return deduplicated_df


def replace_personal_data(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    log: DroppedRowsLogger | None = None,
) -> DataFrame:
    """Pseudonymise ``text`` and update ``n_chars``. All rows are kept, and null texts stay null."""
    pseudonymised_df = docs.withColumn(
        "text", pseudonymised_text(get_session_key(spark))
    )
    if "n_chars" not in docs.columns:
        return pseudonymised_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return pseudonymised_df.withColumn("n_chars", F.coalesce(length, "n_chars"))


def pack_sequences(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    log: DroppedRowsLogger | None = None,
) -> DataFrame:
    """Tokenise every row and assign each chunk a position in a training sequence.

    A null or empty text yields only the end token. Equal-length chunks are placed in input order.
    """
    configure_arrow_batches(spark)
    return packing_plan(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("pseudonyms", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    The first stage drops null, empty and unidentified texts; the second drops duplicates. Rows with
    no id or language are kept, extra columns pass through, and empty input gives empty output.
    Dropped row counts are logged by reason, along with the path of the table that lists the rows.
    """
    return _apply_stages(spark, sf_dir, STAGES, create_scratch_folder(spark).path)


def export(spark: SparkSession, source: str, output: str) -> None:
    """Write the cleaned ``documents``, their token ``sequences`` and the ``dropped`` rows."""
    if not spark.conf.get(SECRET_CONFIG_KEY, None):
        raise ValueError(
            f"set {SECRET_CONFIG_KEY}, or anyone could undo the pseudonyms"
        )
    with scratch_scope(spark):
        docs = _apply_stages(spark, source, STAGES[:-1], f"{output}/dropped.parquet")
        docs.write.parquet(f"{output}/documents.parquet")
        training_sequences(docs).write.parquet(f"{output}/sequences.parquet")


def _apply_stages(
    spark: SparkSession,
    sf_dir: str,
    stages: Sequence[tuple[str, Callable]],
    dropped: str,
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        output_path = create_scratch_folder(spark).path
        log = partial(_write_dropped_rows, f"{dropped}/stage={name}")
        with scratch_scope(spark):
            stage(spark, docs, sf_dir, log).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def _write_dropped_rows(path: str, dropped: DataFrame) -> None:
    df = dropped.toDF("doc_id", "reason", "kept_id")
    df.withColumn(
        "kept_id", F.col("kept_id").cast(df.schema[0].dataType)
    ).write.parquet(path)
    if counts := dict(
        df.sparkSession.read.parquet(path).groupBy("reason").count().collect()
    ):
        logging.getLogger("cuadre").warning("dropped %s; see %s", counts, path)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("source", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new folder for the cleaned documents and their sequences"
    )
    args = parser.parse_args()
    export(build_session(), args.source, args.output)


if __name__ == "__main__":
    main()
