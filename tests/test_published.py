"""Argument rules of the publishing jobs."""

from __future__ import annotations

import pytest

from wordlake.plans.published import check_output_outside, count_object_to_csv, parse_object_uri


def test_object_uris_split_on_the_first_slash():
    assert parse_object_uri("gs://b/a b/c[1].txt") == ("b", "a b/c[1].txt")
    for bad in ("b/x", "gs://b", "gs://b/", "gs:///x"):
        with pytest.raises(ValueError):
            parse_object_uri(bad)


def test_output_may_not_lie_inside_the_input():
    check_output_outside("gs://b/in.txt", "gs://b/out")
    check_output_outside("gs://b/in", "gs://b/input-counts")
    for bad in ("gs://b/in.txt", "gs://b/in.txt/", "gs://b/in.txt/out"):
        with pytest.raises(ValueError):
            check_output_outside("gs://b/in.txt", bad)


def test_exactly_two_arguments(spark, sf0001, tmp_path):
    for args in ([], ["gs://b/x"], ["gs://b/x", str(tmp_path), "extra"]):
        with pytest.raises(ValueError):
            count_object_to_csv(spark, sf0001, args)


def test_command_line_jobs(spark, sf0001, tmp_path):
    from wordlake.cli import main

    csv_out, tsv_out = str(tmp_path / "csv"), str(tmp_path / "tsv")
    assert main(["wordcount", "--tables", sf0001, "gs://lake-inbound-4q7x/incoming/current.txt", csv_out]) == 0
    assert main(["wordcount-raw", "--tables", sf0001, "lake-archive-4q7x", tsv_out]) == 0
    assert any(p.name.endswith(".csv") for p in (tmp_path / "csv").iterdir())
    assert (tmp_path / "tsv" / "_SUCCESS").exists()
    with pytest.raises(ValueError):
        main(["wordcount", "--tables", sf0001, "gs://lake-inbound-4q7x/incoming/current.txt"])
    with pytest.raises(SystemExit):
        main(["wordcount-raw", "--tables", sf0001, "lake-archive-4q7x"])


def test_no_matching_result_part_gives_zero_rows(spark, sf0001):
    from wordlake.plans.store import locate_result_part

    assert locate_result_part(spark, sf0001, prefix="no-such-prefix/").count() == 0
    assert locate_result_part(spark, sf0001, bucket="no-such-bucket").count() == 0
