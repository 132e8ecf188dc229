"""Mining requests given as command lines:
``<algorithm> <data_file> <feature_list> <k> [<n_splits>]``.

Every request is validated before any runs; invalid ones are reported and do
not stop the others.  Valid requests sharing a transaction file and feature
list share one prepared, checkpointed mining table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import mining
from ..sources import lines as line_sources
from ..sources.tables import read_table
from . import baskets
from .common import clean_float

GREEDY, TWO_PHASE = 1, 2
DEFAULT_SPLITS = 4
_INT = re.compile(r"^[+-]?[0-9]+$")


@dataclass
class Request:
    request_id: int
    algorithm: int | None
    data_file: str | None = None
    feature_list: str | None = None
    k: int | None = None
    n_splits: int = DEFAULT_SPLITS
    valid: bool = False


def parse_args(request_id: int, args: str, data_files: set[str], list_sizes: dict[str, int]) -> Request:
    """Parse and validate one request."""
    parts = [p for p in re.split(" +", (args or "").strip()) if p]
    algorithm = int(parts[0]) if parts and _INT.match(parts[0]) else None
    if algorithm is not None and not -2**31 <= algorithm < 2**31:
        algorithm = None  # does not fit the report, and is no known one
    req = Request(request_id, algorithm)
    if len(parts) < 4 or algorithm not in (GREEDY, TWO_PHASE):
        return req
    req.data_file, req.feature_list = parts[1], parts[2]
    if not _INT.match(parts[3]):
        return req
    req.k = int(parts[3])
    if len(parts) >= 5:
        if not _INT.match(parts[4]):
            return req
        req.n_splits = int(parts[4])
    if req.n_splits < 1:
        return req
    if req.data_file != "all" and req.data_file not in data_files:
        return req
    if req.feature_list not in list_sizes:
        return req
    if not 1 <= req.k < list_sizes[req.feature_list]:
        return req
    req.valid = True
    return req


def run_requests(spark: SparkSession, data_dir: str, requests: list[tuple[int, str]]) -> list[tuple]:
    """Validate all requests, then run the valid ones.  Returns rows
    ``(request_id, status, algorithm, itemset, entropy)``."""
    lines = read_table(spark, data_dir, "basket_lines")
    data_files = {r["data_file"] for r in lines.select("data_file").distinct().collect()}
    fl = line_sources.read_feature_list(read_table(spark, data_dir, "feature_lines"))
    list_sizes = {r["list_name"]: r["n"] for r in
                  fl.groupBy("list_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    parsed = [parse_args(rid, args, data_files, list_sizes) for rid, args in requests]
    # Greedy prefixes are nested, so one run with the largest k of a
    # (file, list) serves every greedy request on it, and one per-split run
    # serves every two-phase request with the same split count.
    greedy_k: dict[tuple, int] = {}
    split_rounds: dict[tuple, int] = {}
    for req in parsed:
        if not req.valid:
            continue
        key = (req.data_file, req.feature_list)
        if req.algorithm == GREEDY:
            greedy_k[key] = max(greedy_k.get(key, 0), req.k)
        elif req.k > 1:
            skey = key + (req.n_splits,)
            split_rounds[skey] = max(split_rounds.get(skey, 0), req.k - 1)
    prepared: dict[tuple, baskets.Baskets] = {}
    greedy_runs: dict[tuple, list] = {}
    split_runs: dict[tuple, list] = {}
    out = []
    for req in parsed:
        if not req.valid:
            out.append((req.request_id, "invalid", req.algorithm, None, None))
            continue
        key = (req.data_file, req.feature_list)
        if key not in prepared:
            prepared[key] = baskets.load_baskets(
                spark, data_dir, req.feature_list, None if req.data_file == "all" else req.data_file)
        b = prepared[key]
        if req.algorithm == GREEDY:
            if key not in greedy_runs:
                greedy_runs[key] = mining.mine_greedy(b.inp, greedy_k[key])
            steps = greedy_runs[key][:req.k]
            ranks = [s[1] for s in steps]
            entropy = steps[-1][2]
        else:
            mining.validate_k(req.k, b.inp.n_features)
            split = F.pmod(F.col("tid"), F.lit(req.n_splits))
            if req.k == 1:
                prefixes = [[]]
            else:
                skey = key + (req.n_splits,)
                if skey not in split_runs:
                    split_runs[skey] = mining.greedy_per_split(b.inp, split_rounds[skey], split)
                prefixes = mining.distinct_sets(
                    mining.split_prefixes(split_runs[skey], req.k - 1).values())
            best, _ = mining.best_proposal(b.inp, prefixes)
            ranks, entropy = best["itemset"], best["entropy"]
        out.append((req.request_id, "ok", req.algorithm, " ".join(b.label_list(ranks)), clean_float(entropy)))
    return out


def run_mining_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request of the ``run_requests`` table, validated and run."""
    reqs = [(r["request_id"], r["args"]) for r in
            read_table(spark, data_dir, "run_requests").select("request_id", "args").collect()]
    rows = run_requests(spark, data_dir, reqs)
    return spark.createDataFrame(
        rows, "request_id bigint, status string, algorithm int, itemset string, entropy double")
