"""Tests for the command-line interface. All reviews are synthetic."""

import csv

import pytest

from reviewflow.catalog import discover_jobs
from reviewflow.cli import main
from reviewflow.models.rating import RatingModel
from reviewflow.plans.cascade import route_counts
from tests.support.odd_rows import make_filler_text
from tests.support.tables import assert_same_rows, sorted_rows, write_tables


@pytest.fixture
def export(tmp_path):
    """Write a CSV with custom columns, two separable classes, duplicates and invalid records."""
    reviews = [
        [stars, "so, so", f'{make_filler_text(5 + i, word)}\n"the end"']
        for stars, word in {1: "awful", 5: "great"}.items()
        for i in range(20)
    ]
    invalid_rows = [
        ["n/a", "x", make_filler_text(9)],
        [5, "x", "too short"],
        [5, "", make_filler_text(9)],
    ]
    path = tmp_path / "export.csv"
    with path.open("w", newline="") as file:
        csv.writer(file).writerows(
            [["Stars", "Title", "Review.Body"], *reviews * 2, *invalid_rows]
        )
    return str(path)


@pytest.fixture
def word_list(tmp_path):
    """Return a ``--word-list`` option that rates any text containing "end" or "tea" 3 stars."""
    entries = [{"word": word, "stars": 3} for word in ("end", "tea")]
    data_dir = write_tables(tmp_path / "tables", sentiment_words=entries)
    return f"--word-list={data_dir}/sentiment_words.parquet"


def test_rate_writes_predictions_and_model_from_csv(spark, export, word_list, tmp_path):
    column_args = (
        "--label-column Stars --text-columns Review.Body --short-text-columns Title"
    )
    tuning_args = "--min-tokens 5 --buckets 32 --train-share 0.5 --threshold 1.1"
    main(
        [
            "rate",
            export,
            str(tmp_path / "out"),
            word_list,
            *column_args.split(),
            *tuning_args.split(),
        ]
    )

    pdf = spark.read.parquet(str(tmp_path / "out" / "predictions")).toPandas()
    test_pdf = pdf[pdf.split == "test"]
    assert len(pdf) == 40 and 10 <= len(test_pdf) <= 30
    assert (test_pdf.ml_prediction == test_pdf.rating).all() and (
        test_pdf.llm_prediction == 3
    ).all()
    settings = RatingModel.load(spark, str(tmp_path / "out" / "model")).settings
    assert (
        settings.text_columns == ("title", "review_body")
        and "the" in settings.stop_words
    )


def test_rate_maps_labels_and_stars_to_classes(spark, export, word_list, tmp_path):
    base_args = (
        "--label-column Stars --text-columns Review.Body --min-tokens 5 --threshold 1.1"
    )
    class_args = "--classes 1=0 5=1 --star-classes 3=0"
    main(
        [
            "rate",
            export,
            str(tmp_path / "out"),
            word_list,
            *base_args.split(),
            *class_args.split(),
        ]
    )
    test_df = spark.read.parquet(str(tmp_path / "out" / "predictions")).where(
        "split = 'test'"
    )
    assert sorted_rows(test_df.select("rating", "llm_prediction").distinct()) == [
        (0, 0),
        (1, 0),
    ]


def test_rate_reports_missing_column(spark, export, word_list, tmp_path):
    with pytest.raises(ValueError, match="no column score"):
        main(["rate", export, str(tmp_path / "out"), word_list])


def test_run_passes_settings_and_saves_result(spark, odd_dir, tmp_path):
    main(
        [
            "run",
            "route_counts",
            odd_dir,
            "threshold=0.5",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), route_counts(spark, odd_dir, 0.5)
    )


def test_run_overrides_second_stage_scorer(spark, odd_dir, word_list, capsys):
    main(["run", "second_stage_score", odd_dir, word_list])
    assert "3 stars" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("route_counts data limit=3", "no setting limit"),
        ("route_counts data --word-list words", "no second stage"),
        ("relabel_with_prompt_model data", "--prompt-model"),
    ],
)
def test_run_reports_invalid_arguments(spark, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(["run", *arguments.split()])


def test_jobs_lists_all_jobs_and_excludes_helpers(capsys):
    main(["jobs"])
    job_names = capsys.readouterr().out.splitlines()[::2]
    assert job_names == list(discover_jobs())
    assert {"read_review_folder", "preprocess_reviews", "stream_cascade"} <= set(
        job_names
    )
    assert {"rate_reviews", "saved_rating_model", "read_table"}.isdisjoint(job_names)


def test_jobs_describes_each_job_with_its_settings(capsys):
    for name in discover_jobs():
        main(["jobs", name])
    assert "bucket_counts=[2000, 8000]" in capsys.readouterr().out
