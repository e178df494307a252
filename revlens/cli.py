"""Command line: run one job over a folder of review tables and write its result.

    python -m revlens.cli JOB --input TABLES_DIR --output OUT_DIR
    python -m revlens.cli STREAM_JOB --input LANDING_DIR --output PIPELINE_DIR [--once]

Each job is written with its own sink: CSV with a header for reports,
JSON lines for extracts, Python tuple literals for the raw word count,
labelled text lines for the file profile, Parquet otherwise.  Model jobs
print their held-out metric.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from revlens.operators.reports_text import profile_report_lines
from revlens.plans import approx, cleaning, extracts, ingest, models, products, quality, reports, reviewers, saved_counts, text_mining, timelines, words
from revlens.sources import files

CSV_REPLACE = {
    "yearly_review_summary": reports.yearly_review_summary,
    "top_product_yearly_trends": reports.top_product_yearly_trends,
    "top_product_words": words.top_product_words,
    "combined_yearly_summary": extracts.combined_yearly_summary,
}
CSV_NEW = {
    "raw_line_top_words": saved_counts.raw_line_top_words,
    "saved_counts_top_words": saved_counts.saved_counts_top_words,
    "saved_counts_top_words_merged": saved_counts.saved_counts_top_words_merged,
}
JSON_REPLACE = {
    "five_star_review_extract": extracts.five_star_review_extract,
    "legacy_five_star_extract": extracts.legacy_five_star_extract,
}
PARQUET = {
    "reviews_per_product": reports.reviews_per_product,
    "top_products": reports.top_products,
    "product_yearly_stats": reports.product_yearly_stats,
    "product_review_summary": reports.product_review_summary,
    "rating_histogram_by_year": reports.rating_histogram_by_year,
    "review_length_by_rating": reports.review_length_by_rating,
    "yearly_word_totals": reports.yearly_word_totals,
    "image_reviews_by_year": reports.image_reviews_by_year,
    "helpful_votes_by_rating": reports.helpful_votes_by_rating,
    "reviewer_activity": reports.reviewer_activity,
    "top_reviewers": reports.top_reviewers,
    "review_table_profile": reports.review_table_profile,
    "review_word_frequencies": words.review_word_frequencies,
    "review_top_words": words.review_top_words,
    "per_product_top_words": words.per_product_top_words,
    "review_word_counts": words.review_word_counts,
    "saved_word_counts": saved_counts.saved_word_counts,
    "reviewer_product_overlap": reviewers.reviewer_product_overlap,
    "coordinated_reviewers": reviewers.coordinated_reviewers,
    "adjusted_product_ratings": products.adjusted_product_ratings,
    "review_burst_sessions": timelines.review_burst_sessions,
    "rating_before_review": timelines.rating_before_review,
    "review_search": text_mining.review_search,
    "review_phrases": text_mining.review_phrases,
    "product_complaints": text_mining.product_complaints,
    "review_topics": text_mining.review_topics,
    "column_null_counts": quality.column_null_counts,
    "duplicate_review_rows": quality.duplicate_review_rows,
    "repeated_review_keys": quality.repeated_review_keys,
    "review_quality_report": quality.review_quality_report,
    "legacy_review_conform": extracts.legacy_review_conform,
    "approx_distinct_by_year": approx.approx_distinct_by_year,
    "approx_review_length_quantiles": approx.approx_review_length_quantiles,
    "approx_distinct_words_by_year": approx.approx_distinct_words_by_year,
    "approx_top_words": approx.approx_top_words,
    "review_ingest_rejects": ingest.review_ingest_rejects,
    "landed_file_summary": ingest.landed_file_summary,
    "late_review_arrivals": ingest.late_review_arrivals,
    "review_latest_versions": ingest.review_latest_versions,
    "review_kept_records": ingest.review_kept_records,
    "sentiment_labelled_reviews": models.sentiment_labelled_reviews,
    "rating_model_tokens": models.rating_model_tokens,
    "keyed_review_split": models.keyed_review_split,
    "verified_flag_index": models.verified_flag_index,
    "sentiment_vocabulary": models.sentiment_vocabulary,
    "review_term_counts": models.review_term_counts,
    "term_idf_weights": models.term_idf_weights,
    "sentiment_batch_scoring": models.sentiment_batch_scoring,
    "sentiment_auc_by_year": models.sentiment_auc_by_year,
    "sentiment_term_weights": models.sentiment_term_weights,
    "legacy_sentiment_scoring": models.legacy_sentiment_scoring,
    "rating_model_weights": models.rating_model_weights,
}
SPECIAL = [
    "cleaned_reviews",
    "landed_batch_merge",
    "product_recommendations",
    "raw_line_word_count",
    "review_file_profile",
    "review_file_ingest",
    "sentiment_classifier",
    "sentiment_classifier_reference_order",
    "rating_regression",
    "rating_regression_reference_order",
]


STREAMS = [
    "stream_ingest",
    "stream_yearly_summary",
    "stream_word_frequencies",
    "stream_product_counts",
    "stream_daily_counts",
    "stream_rating_alerts",
]


def job_names() -> list[str]:
    """Every job the command line can run."""
    return sorted([*CSV_REPLACE, *CSV_NEW, *JSON_REPLACE, *PARQUET, *SPECIAL, *STREAMS])


def start_stream(spark: SparkSession, job: str, landing_dir: str, pipeline_dir: str, once: bool = True):
    """Start a streaming job over ``landing_dir``; outputs and checkpoints live under ``pipeline_dir``."""
    import os

    from revlens.streaming import aggregates, alerts, ingest

    if job == "stream_ingest":
        paths = ingest.IngestPaths.under(pipeline_dir, five_star=True)
        return ingest.start_review_ingest(spark, landing_dir, paths, available_now=once, processing_time="1 minute")
    if job == "stream_rating_alerts":
        return alerts.start_rating_alerts(spark, landing_dir, pipeline_dir, available_now=once, processing_time="1 minute")
    starters = {
        "stream_yearly_summary": aggregates.start_yearly_summary,
        "stream_word_frequencies": aggregates.start_word_frequencies,
        "stream_product_counts": aggregates.start_product_counts,
        "stream_daily_counts": aggregates.start_daily_counts,
    }
    stream = aggregates.kept_records_stream(spark, landing_dir)
    out = os.path.join(pipeline_dir, job)
    return starters[job](stream, out, os.path.join(pipeline_dir, "_checkpoints", job), available_now=once)


def run(spark: SparkSession, job: str, input_dir: str, output_dir: str) -> str:
    """Run ``job`` and write its result under ``output_dir``; returns a one-line summary.

    Streaming jobs read landed files from ``input_dir``, process the files
    present and stop (see :func:`start_stream` for continuous runs).
    """
    if job in STREAMS:
        query = start_stream(spark, job, input_dir, output_dir, once=True)
        query.awaitTermination()
        return f"{job}: processed the landed files into {output_dir}"
    if job in CSV_REPLACE:
        files.write_csv(CSV_REPLACE[job](spark, input_dir), output_dir, mode="overwrite")
    elif job in CSV_NEW:
        files.write_csv(CSV_NEW[job](spark, input_dir), output_dir, mode="errorifexists")
        if job.startswith("saved_counts"):
            from revlens.sources.saved_counts import malformed_record_count
            from revlens.sources.tables import read_word_count_records

            bad = malformed_record_count(read_word_count_records(spark, input_dir)).first()["malformed"]
            return f"{job}: written to {output_dir}; {bad} malformed record lines dropped"
    elif job in JSON_REPLACE:
        files.write_jsonl(JSON_REPLACE[job](spark, input_dir), output_dir, mode="overwrite")
    elif job in PARQUET:
        PARQUET[job](spark, input_dir).write.mode("overwrite").parquet(output_dir)
    elif job == "raw_line_word_count":
        files.write_tuple_records(saved_counts.raw_line_word_count(spark, input_dir), output_dir)
    elif job == "review_file_profile":
        files.write_text(profile_report_lines(ingest.review_file_profile(spark, input_dir)), output_dir)
    elif job == "cleaned_reviews":
        cleaning.write_cleaned_reviews(spark, input_dir, output_dir)
    elif job == "landed_batch_merge":
        changed = ingest.landed_batch_merge(spark, input_dir, store_dir=output_dir)
        inserted, updated = changed.groupBy().sum("inserted", "updated").first()
        return f"{job}: {inserted or 0} reviews inserted and {updated or 0} updated in {output_dir}"
    elif job == "product_recommendations":
        share = reviewers.run_product_recommendations(spark, input_dir, output_dir)
        return f"{job}: found {share or 0:.1%} of the products held out"
    elif job == "review_file_ingest":
        ingest.review_file_ingest(spark, input_dir).write.mode("overwrite").parquet(f"{output_dir}/reviews")
        ingest.review_ingest_rejects(spark, input_dir).write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    elif job in ("sentiment_classifier", "sentiment_classifier_reference_order"):
        order = "all" if job.endswith("reference_order") else "train"
        auc = models.run_sentiment_classifier(spark, input_dir, output_dir, fit_features_on=order)
        return f"{job}: test AUC {auc:.6f}"
    elif job in ("rating_regression", "rating_regression_reference_order"):
        order = "all" if job.endswith("reference_order") else "train"
        rmse = models.run_rating_regression(spark, input_dir, output_dir, fit_features_on=order)
        return f"{job}: test RMSE {rmse:.6f}"
    else:
        raise ValueError(f"unknown job {job!r}; known jobs: {', '.join(job_names())}")
    return f"{job}: written to {output_dir}"


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job in a new or existing session and print its summary."""
    parser = argparse.ArgumentParser(prog="revlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("--input", required=True, help="folder holding the <table>.parquet review tables")
    parser.add_argument("--output", required=True, help="output folder of the job")
    parser.add_argument("--once", action="store_true", help="streaming jobs: process the files present, then stop")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"revlens-{args.job}").getOrCreate()
    if args.job in STREAMS:
        query = start_stream(spark, args.job, args.input, args.output, once=args.once)
        query.awaitTermination()
        print(f"{args.job}: stopped after batch {query.lastProgress['batchId'] if query.lastProgress else 'none'}")
        return 0
    print(run(spark, args.job, args.input, args.output))
    return 0


if __name__ == "__main__":
    sys.exit(main())
