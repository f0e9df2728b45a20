"""Test assessment behaviour not covered by cross-checks: ordering, options and written reports."""

from tableferry.operators.profiling import value_distribution
from tableferry.plans import assessment
from tests.support import row_multiset, frame, collect_rows


def test_phones_are_sorted_by_format(spark, awkward_dir):
    labels = [
        row[-1] for row in collect_rows(assessment.phone_formats(spark, awkward_dir))
    ]
    assert labels == sorted(labels)
    assert len(set(labels)) == 6


def test_statuses_are_sorted_by_descending_count(spark, awkward_dir):
    counts = [
        row[1]
        for row in collect_rows(assessment.status_distribution(spark, awkward_dir))
    ]
    assert counts == sorted(counts, reverse=True)


def test_distribution_can_ignore_case_and_trailing_spaces(spark):
    codes = frame(spark, [("a",), ("A ",), (" a",), (None,)], "code string")
    distribution = value_distribution(codes, "code", fold_case=True)
    assert dict(collect_rows(distribution)) == {"a": 2, " a": 1, None: 1}


def test_written_profiles_match_corresponding_queries(spark, awkward_dir, tmp_path):
    assessment.assess_legacy_data(spark, awkward_dir, str(tmp_path))
    (run_dir,) = (tmp_path / "assessment").iterdir()
    profiles = [path for path in run_dir.iterdir() if path.name in assessment.__all__]
    assert len(profiles) == 5
    for path in profiles:
        query = getattr(assessment, path.name)
        assert row_multiset(spark.read.parquet(str(path))) == row_multiset(
            query(spark, awkward_dir)
        )
