"""Targeting publishes a ranking and model that reload, rescore and serve consistently."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from cardlift.plans import targeting
from cardlift.sources import ranking_io
from tests.conftest import RAW, data_dir


def test_publish_reload_rescore_and_serve(spark):
    folder = data_dir("odd")
    gold = tempfile.mkdtemp(prefix="cardlift-gold-")
    ranking = targeting.run_targeting(spark, folder, gold)
    rows = ranking.collect()
    n = len(rows)
    assert sorted(r.priority_rank for r in rows) == list(range(1, n + 1))
    by_rank = sorted(rows, key=lambda r: r.priority_rank)
    pairs = [(r.priority_score, r.cliente_id) for r in rows]
    assert [(r.priority_score, r.cliente_id) for r in by_rank] == sorted(pairs, key=lambda x: (-x[0], x[1]))
    # Higher deciles never hold lower scores.
    lo = {d: min(r.priority_score for r in rows if r.priority_decile == d) for d in {r.priority_decile for r in rows}}
    hi = {d: max(r.priority_score for r in rows if r.priority_decile == d) for d in lo}
    assert all(lo[d] >= hi[e] for d in lo for e in hi if d > e)

    model = ranking_io.load_model(f"{gold}/model")
    cands = targeting._candidate_features(targeting.Run(spark, folder))
    again = {r.cliente_id: r for r in targeting.rank_scores(targeting.model.predict(model, cands)).collect()}
    for r in rows:
        a = again[r.cliente_id]
        assert abs(a.priority_score - r.priority_score) <= 1e-12 * max(1.0, abs(r.priority_score))
        assert (a.priority_rank, a.priority_decile) == (r.priority_rank, r.priority_decile)

    csv = ranking_io.read_ranking_csv(spark, f"{gold}/ranking_csv")
    top = csv.where(F.col("priority_rank") <= 25).orderBy("priority_rank").collect()
    assert [r.priority_rank for r in top] == list(range(1, 26))
    rec = json.loads(csv.select(
        ranking_io.json_records(csv, ["cliente_id", "priority_score", "priority_rank", "priority_decile"]).alias("j")
    ).where(F.col("priority_rank") == 1).first().j)
    assert set(rec) == {"cliente_id", "priority_score", "priority_rank", "priority_decile"}
    assert isinstance(rec["priority_rank"], int) and isinstance(rec["priority_score"], float)


def test_lookup_is_a_prefix_that_grows_with_the_limit(spark):
    folder = data_dir("odd")
    small = [r.cliente_id for r in targeting.top_priorities_lookup(spark, folder, limit=5).collect()]
    large = [r.cliente_id for r in targeting.top_priorities_lookup(spark, folder, limit="40").collect()]
    assert len(small) == 5 and len(large) == 40
    assert large[:5] == small


def test_changed_input_gets_a_ranking_and_model_of_its_own(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    for table in RAW:
        spark.read.parquet(f"{data_dir('odd')}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    first = {r.cliente_id: r.priority_rank for r in targeting.targeting_run(spark, str(folder)).collect()}
    # Half of the customers leave the master after the ranking was published.
    customers = spark.read.parquet(f"{data_dir('odd')}/bank_customers.parquet")
    kept = customers.where(F.pmod(F.xxhash64("cliente_id"), F.lit(2)) == 0)
    kept.write.mode("overwrite").parquet(f"{folder}/bank_customers.parquet")
    rescored = {r.cliente_id: (r.priority_rank, r.priority_score) for r in targeting.saved_model_rescoring(spark, str(folder)).collect()}
    gold = targeting.published_run(spark, str(folder))
    published = {r.cliente_id: (r.priority_rank, r.priority_score) for r in spark.read.parquet(f"{gold}/ranking_parquet").collect()}
    assert rescored == published
    assert set(published) < set(first)
