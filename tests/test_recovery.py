"""Multi-step jobs must not depend on intermediate data stored only on executors."""

import pytest

from fleetrisk.cli import discover_jobs
from tests.support import assert_survives_executor_loss


@pytest.mark.parametrize(
    "name", ["route_adjusted_speed", "route_choices", "forward_accident_risk"]
)
def test_result_is_unchanged_by_executor_data_loss_after_each_step(
    spark, small_data, name, monkeypatch
):
    assert_survives_executor_loss(spark, discover_jobs()[name], small_data, monkeypatch)
