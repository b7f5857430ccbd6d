"""Tests for target parallelism and report logging."""

import logging
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error, try_divide

from reviewflow.reporting import log_report
from reviewflow.session import target_parallelism


@pytest.mark.parametrize(
    ("grows", "present", "planned"),
    [("false", 2, 2), ("true", 2, 900), ("True", 4000, 4000)],
)
def test_target_parallelism_accounts_for_dynamic_allocation(grows, present, planned):
    conf = {
        "spark.dynamicAllocation.enabled": grows,
        "spark.sql.shuffle.partitions": "900",
    }
    session = SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(defaultParallelism=present)
    )
    assert target_parallelism(session) == planned


def test_report_is_logged_as_table(spark, caplog):
    log_report(
        "Shares", spark.range(2).select("id", try_divide(lit(1), "id").alias("share"))
    )
    assert caplog.messages == ["Shares\nid  share\n0   null\n1   1.0000"]


def test_report_is_not_computed_when_log_level_is_disabled(spark, caplog):
    with caplog.at_level(logging.WARNING, "reviewflow"):
        log_report("Costly", spark.range(1).select(raise_error("computed")))
    assert caplog.messages == []
