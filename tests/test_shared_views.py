"""Miners over the shared tables against hand-checked expected selections."""

import pytest

from entroset.plans import shared_views as sv


def steps(df):
    rows = df.collect()
    return [r["item"] for r in rows], [round(r["entropy"], 6) for r in rows]


def test_documents_greedy(spark, sf_small):
    items, ent = steps(sv.mine_greedy_documents(spark, sf_small))
    assert items == ["a", "en", "er", "ou"]
    assert ent == [0.693097, 1.345551, 1.933089, 2.433692]


def test_brand_baskets_greedy(spark, sf_small):
    items, ent = steps(sv.mine_greedy_brand_baskets(spark, sf_small))
    assert items == ["Brand#13", "Brand#25", "Brand#22", "Brand#11"]
    assert ent == [0.536149, 1.048002, 1.547307, 2.040979]


@pytest.mark.parametrize("job,itemset,entropy", [
    (sv.mine_two_phase_documents, "as en er", 2.016647),
    (sv.mine_two_phase_brand_baskets, "Brand#19 Brand#2 Brand#4", 1.398195),
])
def test_two_phase_at_larger_scale(spark, data_root, job, itemset, entropy):
    row = job(spark, f"{data_root}/sf0.01").collect()[0]
    assert row["itemset"] == itemset
    assert round(row["entropy"], 6) == entropy


def test_user_days_greedy(spark, data_root):
    items, ent = steps(sv.mine_greedy_user_days(spark, f"{data_root}/sf0.01"))
    assert items == ["view", "signup", "click", "purchase"]
    assert ent == [0.674462, 1.346238, 2.013793, 2.669520]


def test_user_days_reject_k_at_feature_count(spark, data_root):
    with pytest.raises(ValueError):
        sv.mine_greedy_user_days(spark, f"{data_root}/sf0.01", k=5)
