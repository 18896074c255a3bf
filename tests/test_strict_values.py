"""Values that are nearly right, made up for the tests, and tables that jobs must leave alone."""

from uuid import uuid4

import pytest

from tickflow.functions.times import is_exact_utc_text
from tickflow.jobs import streams
from tickflow.operators.peaks import parse_date_param
from tickflow.session import run_folder


def test_a_line_break_after_a_time_is_not_exact(spark):
    texts = ["2024-03-01T00:00:00Z", "2024-03-01T00:00:00Z\n", "2024-03-01T00:00:00Z\r"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(is_exact_utc_text(frame.t)).collect()] == [True, False, False]
    with pytest.raises(ValueError):
        parse_date_param("2024-03-01\n")


def test_curation_resumes_in_its_work_folder(spark, small_dir):
    work_dir = run_folder(spark, "resumed")
    first = streams.curate_landing(spark, small_dir, work_dir=work_dir).count()
    assert first > 0 and streams.curate_landing(spark, small_dir, work_dir=work_dir).count() == first


def test_error_lines_are_whole_json_objects(spark):
    from tickflow.operators.landing import error_records

    # made-up failure records; all but the first two lines have something beside one object
    lines = ['{"errorCode":"a"}', ' {"errorCode":"b","more":{"x":[1]}} ', '{"errorCode":"c"} junk', '{"errorCode":"d"}]', '{"errorCode":"e"}}',
             '{"errorCode":"f"}{"errorCode":"g"}', '{"errorCode":"h"},{"errorCode":"i"}', '{"errorCode":"j"}] junk', '{"errorCode":"k"}} junk', "[1]", "null"]
    key = "errors/year=2024/month=01/day=05/hour=10/processing-failed/a"
    objects = spark.createDataFrame([(key, "\n".join(lines))], "object_key string, body string")
    assert [(r.line_index, r.error_code) for r in error_records(objects).collect()] == [(0, "a"), (1, "b")]
