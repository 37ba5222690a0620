"""Why a forest votes as it does, against a plain walk of the node table."""

import os

import pytest

from sylva.operators.cleaning import FEATURES
from sylva.plans import models
from sylva.sources.tables import read_table


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_credits_match_a_walk_and_add_up(spark, data_root, name):
    folder = os.path.join(data_root, name)
    nodes = {(r.tree_id, r.node_id): r for r in read_table(spark, folder, "forest_nodes").where("model_name = 'iris-rf' and version = 2").collect()}
    version = max((r for r in read_table(spark, folder, "model_versions").collect() if (r.model_name, r.version) == ("iris-rf", 2)), key=lambda r: r.updated_at)
    scored = {r.specimen_id: r for r in models.score_table(spark, folder).collect()}
    values = {r.specimen_id: r for r in models._featured(spark, folder).select("specimen_id", *FEATURES).collect()}
    rows = models.explain_predictions(spark, folder).collect()
    assert len(rows) == 4 * len(scored) == len({(r.specimen_id, r.feature) for r in rows})
    want = {}
    for i, r in scored.items():
        credits, base = dict.fromkeys(FEATURES, 0.0), 0.0

        def share(n):
            return n.class_counts[r.prediction] / sum(n.class_counts) * n.tree_weight if sum(n.class_counts) else 0.0

        for tree in {t for t, _ in nodes}:
            n = nodes[tree, 0]
            base += share(n)
            while None not in (n.feature, n.threshold, n.left_id, n.right_id) and (tree, n.left_id) in nodes and (tree, n.right_id) in nodes:
                feature = version.feature_names[n.feature]
                after = nodes[tree, n.left_id if values[i][feature] <= n.threshold else n.right_id]
                credits[feature] += share(after) - share(n)
                n = after
        want[i] = (credits, base)
    for r in rows:
        credits, base = want[r.specimen_id]
        assert r.contribution == pytest.approx(credits[r.feature], abs=1e-9) and r.base_votes == pytest.approx(base)
        assert r.predicted_label == scored[r.specimen_id].predicted_label
        assert r.class_votes == pytest.approx(max(scored[r.specimen_id].votes)) == pytest.approx(base + sum(credits.values()))
