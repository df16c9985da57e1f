import numpy as np
import pytest

from fleetrisk.ml.segments import PROFILE_FEATURES
from fleetrisk.plans import models
from fleetrisk.plans.inputs_sql import FLEET_CTES
from fleetrisk.sources.tables import TableFolder
from tests import made_up
from tests.support import assert_same_rows, sorted_column_values, run_sql, sorted_rows

DRIVER_PROFILES_SQL = f"""
WITH {FLEET_CTES}
SELECT driver, speed_mean, speed_std, severity_score / total_alarms AS severity_per_alarm, mean_duration, night_share
FROM summary JOIN fatigue USING (driver)"""


def segment_drivers_from_speeds(spark, tmp_path, speeds):
    alarms = [
        {"driver": f"{index:03d}", "alarm_type": "swaying", "speed_kmh": str(speed)}
        for index, speed in enumerate(speeds)
    ]
    return models.driver_segments(
        spark, made_up.write_tables(tmp_path, alarms=alarms * 3 + alarms[:1])
    )


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_segments_are_converged_kmeans_clusters(spark, request, data, out_dir):
    data_dir = request.getfixturevalue(data)
    segments_pdf = (
        models.driver_segments(spark, data_dir, out_dir)
        .toPandas()
        .set_index("driver")
        .sort_index()
    )
    profiles_pdf = (
        run_sql(data_dir, DRIVER_PROFILES_SQL).df().set_index("driver").sort_index()
    )
    assert segments_pdf.index.tolist() == profiles_pdf.index.tolist()
    scaled_pdf = (profiles_pdf - profiles_pdf.mean()) / profiles_pdf.std()
    centroids = scaled_pdf.groupby(segments_pdf.segment).mean().to_numpy()
    distances = np.linalg.norm(scaled_pdf.to_numpy()[:, None] - centroids, axis=2)
    assert segments_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(segments_pdf)), segments_pdf.segment], abs=1e-9
    )
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.99
    sort_keys = [
        (-len(group), group.index.min()) for _, group in segments_pdf.groupby("segment")
    ]
    assert len(sort_keys) == 5 and sort_keys == sorted(sort_keys)
    profiles_by_segment = profiles_pdf[list(PROFILE_FEATURES)].groupby(
        segments_pdf.segment
    )
    expected = [
        (segment_id, len(group), *group.mean())
        for segment_id, group in profiles_by_segment
    ]
    assert_same_rows(TableFolder(spark, out_dir).read("segment_profiles"), expected)


def test_five_distinct_points_yield_five_segments_despite_imbalance(spark, tmp_path):
    segments_df = segment_drivers_from_speeds(
        spark, tmp_path, [40] * 200 + [40.001, 40.1, 50, 9000]
    )
    assert [row[1] for row in sorted_rows(segments_df)] == [0] * 200 + [1, 2, 3, 4]
    assert max(sorted_column_values(segments_df, "distance")) < 1e-9


def test_identical_drivers_share_one_segment(spark, tmp_path):
    assert sorted_rows(segment_drivers_from_speeds(spark, tmp_path, [47.3, 47.3])) == [
        ("000", 0, 0.0),
        ("001", 0, 0.0),
    ]


def test_empty_input_returns_no_segments(spark, empty_data):
    assert models.driver_segments(spark, empty_data).count() == 0
