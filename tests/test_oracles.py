"""Spark jobs against their DuckDB statements over the same tables."""

import math

import duckdb
import pytest

from entroset.plans import baskets, shared_views, text_files

TABLES = ["basket_lines", "feature_lines", "word_lists", "lineitem", "part",
          "events", "documents", "text_lines"]

CASES = [
    (baskets.read_transactions, baskets.READ_TRANSACTIONS_SQL),
    (baskets.dataset_stats, baskets.DATASET_STATS_SQL),
    (baskets.item_entropy, baskets.ITEM_ENTROPY_SQL),
    (baskets.filter_min_items, baskets.FILTER_MIN_ITEMS_SQL),
    (baskets.unknown_items, baskets.UNKNOWN_ITEMS_SQL),
    (baskets.remaining_features, baskets.REMAINING_FEATURES_SQL),
    (baskets.transaction_audit, baskets.TRANSACTION_AUDIT_SQL),
    (baskets.read_word_lists, baskets.READ_WORD_LISTS_SQL),
    (baskets.read_feature_list, baskets.READ_FEATURE_LIST_SQL),
    (baskets.keep_feature_items, baskets.KEEP_FEATURE_ITEMS_SQL),
    (baskets.build_vocabulary, baskets.BUILD_VOCABULARY_SQL),
    (baskets.project_itemset, baskets.PROJECT_ITEMSET_SQL),
    (baskets.binary_encode, baskets.BINARY_ENCODE_SQL),
    (baskets.extension_counts, baskets.EXTENSION_COUNTS_SQL),
    (baskets.extension_cells, baskets.EXTENSION_CELLS_SQL),
    (baskets.projection_counts, baskets.PROJECTION_COUNTS_SQL),
    (baskets.joint_entropy, baskets.JOINT_ENTROPY_SQL),
    (baskets.feature_list_audit, baskets.FEATURE_LIST_AUDIT_SQL),
    (baskets.itemset_subsets, baskets.ITEMSET_SUBSETS_SQL),
    (baskets.marginalize_cells, baskets.MARGINALIZE_CELLS_SQL),
    (shared_views.clean_documents, shared_views.CLEAN_DOCUMENTS_SQL),
    (text_files.tokenize, text_files.TOKENIZE_SQL),
    (baskets.best_itemset, baskets.BEST_ITEMSET_SQL),
    (baskets.best_extension, baskets.BEST_EXTENSION_SQL),
    (baskets.entropy_upper_bound, baskets.ENTROPY_UPPER_BOUND_SQL),
    (baskets.write_transactions, baskets.WRITE_TRANSACTIONS_SQL),
    (baskets.write_binary_matrix, baskets.WRITE_BINARY_MATRIX_SQL),
    (shared_views.brand_item_entropy, shared_views.BRAND_ITEM_ENTROPY_SQL),
    (shared_views.user_day_transactions, shared_views.USER_DAY_TRANSACTIONS_SQL),
    (shared_views.document_word_count, shared_views.DOCUMENT_WORD_COUNT_SQL),
    (text_files.word_count, text_files.WORD_COUNT_SQL),
]


def norm(v):
    if isinstance(v, float):
        return round(v, 9) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    expect = rows_of(con.sql(sql).fetchall())
    got = rows_of(job(spark, data_dir).collect())
    assert len(got) == len(expect)
    for g, e in zip(got, expect):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, abs_tol=1e-9)
            else:
                assert a == b
