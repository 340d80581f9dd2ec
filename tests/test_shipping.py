"""Tests that executor-side Python code runs without this package installed on the executors."""

import os
import subprocess
import sys
from pathlib import Path

DRIVER_SCRIPT = """
import sys

sys.path.insert(0, sys.argv[1])

from ebbline import get_session
from ebbline.analysis.profiles import feature_correlations
from ebbline.evaluation.calibration import fit_isotonic
from ebbline.models import classifiers
from ebbline.models.attribution import attribute_scores
from ebbline.models.classifiers import boosted_deep
from ebbline.models.preparation import PopulationScaler
from tests.building import SCORE_SCHEMA, planted_features, table

spark = get_session("local[2]", {"spark.sql.shuffle.partitions": "2"})
features = planted_features(spark, rows_per_window=4)
rows = PopulationScaler(["recency_days"]).fit(features).transform(features)
assert attribute_scores(boosted_deep(trees=1, max_depth=1).fit(rows), rows, ["recency_days"]).count() == 20
assert len(feature_correlations(features).collect()) == 190
assert fit_isotonic(table(spark, [("m", 1, 0.5, 1)], SCORE_SCHEMA)).count() == 1
classifiers.MIN_ROWS_FOR_BLOCKS = 1
assert boosted_deep(trees=2, max_depth=2).fit(rows).getNumTrees == 2
"""


def test_executors_do_not_require_package_installation(tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", DRIVER_SCRIPT, str(Path(__file__).parents[1])]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert result.returncode == 0, result.stderr[-2000:]
