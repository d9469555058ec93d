"""Paper recommendations from reading histories, using personalised PageRank.

A random walk starts at a work in the history and follows citations in either direction until it stops; a
paper's score is the probability of stopping there. Three methods compute the scores for all requests at
once, and the one expected to shuffle the fewest rows is used.

The *linear solver* treats the visit counts as a linear system. Its eigenvalues are real, so Chebyshev iteration
(Golub and Varga, 1961) needs far fewer steps than the length of a walk and has a deterministic error bound. One
row holds the values of many requests, but after a few steps every iteration touches the whole graph.

*Sampling* pushes the probability mass of unfinished walks, the *residual*, only from the works that hold it.
A single highly cited work would spread every residual over the whole graph, so no push is much smaller than a
*quantum*: a work with too little mass for all its neighbours pushes to a stratified sample of them, and mass below
one quantum is randomly rounded to a full quantum or zero (compare Wang et al., 2017). This is unbiased, gives a score
``s`` a variance of at most ``s * quantum``, and bounds the pushes per request regardless of the graph's size.
Random draws are hash-based and probabilities are fixed-point integers, so results are exactly reproducible.

*Bidirectional estimation* runs exact forward pushes, but leaves a residual unpushed (``parked``) if it is small
relative to the work's degree. Walks are reversible, so a work's error is at most its degree times the largest
unpushed residual per neighbour. Where that exceeds the tolerance, reverse walks are sampled from the work to estimate
its share of the unpushed residuals (Lofgren et al., 2015). They have the same variance bound as sampling and are
shared by all requests, so the number of pushes grows roughly with the square root of the graph's size.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from citelake import scratch
from citelake.config import WalkSettings
from citelake.operators.graph import CitationGraph, get_iteration_conf
from citelake.operators.relational import (
    sum_by,
    top_k_per_group,
    union_all,
    with_group_size,
    with_rank,
    filter_not_null,
)
from citelake.session import task_count, clone_session

_FIXED_POINT_SCALE = 2**50
# The error tolerance covers at least this many standard deviations of a score.
_NUM_STD_DEVIATIONS = 6
_STEPS_PER_TABLE = 6
_MIN_PUSHES_PER_TASK = 100_000
_MAX_PUSHES_PER_TASK = 16_000_000

# The linear solver uses wide rows with one column (lane) per request in a block. Their cost is measured in pushes.
_LANE_COLUMNS = [f"lane_{number}" for number in range(16)]
_PUSHES_PER_WIDE_ROW = 2

# Heuristics used only to plan bidirectional estimation. Over all steps, a work's unpushed residual per neighbour is up to
# about _RESIDUAL_PUSH_COST * least_push, and a request's exact pushes cost about _EXACT_PUSH_SHARE / least_push.
_RESIDUAL_PUSH_COST = 6
_EXACT_PUSH_SHARE = 0.3

_WALK_STATE_KEYS = ["request_id", "work_id", "slices"]
_SLICE_KEYS = ["work_id", "slice"]


def recommend(
    works: DataFrame,
    citations: DataFrame,
    histories: DataFrame,
    limit: int = 20,
    settings: WalkSettings = WalkSettings(),
) -> DataFrame:
    """Return each request's top-scoring works with a 1-based ``rank``, excluding its history and untitled works."""
    scores = personalised_pagerank(CitationGraph(works, citations), histories, settings)
    titled_works = filter_not_null(works, "title")
    candidates = scores.join(histories, ["request_id", "work_id"], "left_anti").join(
        titled_works, "work_id", "left_semi"
    )
    top_works = scratch.stage(
        top_k_per_group(candidates, ["request_id"], [desc("score"), "work_id"], limit),
        "best",
    )
    return titled_works.join(top_works, "work_id").select(
        "request_id", "work_id", "rank", "score", "title", "year"
    )


def personalised_pagerank(
    graph: CitationGraph,
    histories: DataFrame,
    settings: WalkSettings = WalkSettings(),
    slice_size: int = 4096,
) -> DataFrame:
    """Compute the positive ``score`` values by ``request_id`` and ``work_id``, within the configured error tolerances.

    ``histories`` may have any number of works per request; duplicates and unknown works are ignored. A walk stays
    at a work without neighbours. ``slice_size`` is the approximate limit on one work's neighbours per task.
    """
    stop_probability = settings.stop_probability
    if not (
        0 < stop_probability < 1
        and 0 < settings.absolute_error < 1
        and settings.relative_error > 0
    ):
        raise ValueError(
            "stop_probability and absolute_error must lie between 0 and 1, and relative_error above 0"
        )
    adjacency, hubs = build_adjacency_slices(graph, slice_size)
    adjacency_table = scratch.StagedTable(adjacency, "adjacency")
    starts = scratch.StagedTable(
        _starts(graph, histories, hubs),
        "walks",
        requests=F.sum(col("residual") / _FIXED_POINT_SCALE),
    )

    method, pushes = _choose_cheapest_method(
        graph, round(starts.totals["requests"] or 0), settings
    )
    with _cache_partitioned_adjacency(
        graph, adjacency_table, 2 * graph.edge_count + int(pushes)
    ) as adjacency:
        visits = method(graph, starts, adjacency, settings)

    isolated = starts.read(graph.spark).join(
        adjacency_table.read(graph.spark), "work_id", "left_anti"
    )
    stop_overrides = scratch.stage(
        isolated.select("work_id", lit(1.0).alias("stopping")).distinct(), "lone"
    )
    score = (
        coalesce("stopping", lit(stop_probability)) * col("visits") / _FIXED_POINT_SCALE
    )
    visited = visits.filter("visits > 0").join(stop_overrides, "work_id", "left")
    return visited.select(
        "request_id", graph.unpack("work_id").alias("work_id"), score.alias("score")
    )


def compute_chebyshev_step_sizes(
    settings: WalkSettings, max_degree: int
) -> list[float]:
    """Compute the step sizes that bring every score from the linear solver within the absolute error.

    They are the reciprocal roots of the Chebyshev polynomial ``T`` over the eigenvalue range, and leave
    an error of at most ``sqrt(degree) / T(1 / damping)``. Leja ordering, which takes each root as far as
    possible from the previous ones, keeps rounding errors from growing (Reichel, 1991).
    """
    damping = 1 - settings.stop_probability
    num_steps = math.ceil(
        math.acosh(math.sqrt(max(max_degree, 1)) / settings.absolute_error)
        / math.acosh(1 / damping)
    )
    remaining = [
        1 + damping * math.cos(math.pi * (i + 0.5) / num_steps)
        for i in range(num_steps)
    ]
    roots = []
    while remaining:
        roots.append(
            max(
                remaining,
                key=lambda root: sum(
                    math.log(abs(root - previous)) for previous in roots
                ),
            )
        )
        remaining.remove(roots[-1])
    return [1 / root for root in roots]


def build_adjacency_slices(
    graph: CitationGraph, slice_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return undirected adjacency lists split into bounded slices, and the hubs that need multiple ``slices``.

    Each row holds its distinct ``targets``, the slice count of each target, and its ``share`` of the work's ``degree``.
    """
    edges = graph.edges.select(*map(graph.pack, graph.edges.columns)).toDF(
        "work_id", "target"
    )
    symmetric_edges = edges.union(edges.select("target", "work_id")).filter(
        "work_id != target"
    )
    distinct_edges = scratch.stage(symmetric_edges.distinct(), "links")
    hub_degrees = (
        distinct_edges.groupBy("work_id")
        .agg(count("*").alias("degree"))
        .filter(col("degree") > slice_size)
    )
    hubs = scratch.stage(
        hub_degrees.withColumn("slices", ceil(col("degree") / slice_size).cast("int")),
        "hubs",
    )
    sliced = (
        distinct_edges.join(hubs, "work_id", "left")
        .join(
            hubs.select("work_id", "slices").toDF("target", "target_slices"),
            "target",
            "left",
        )
        .fillna({"slices": 1, "target_slices": 1})
        .groupBy("work_id", pmod(F.hash("target"), "slices").alias("slice"), "degree")
        .agg(sort_array(collect_list(struct("target", "target_slices"))).alias("own"))
    )
    share = coalesce(F.size("own") / col("degree"), lit(1.0)).alias("share")
    degree = coalesce("degree", F.size("own")).alias("degree")
    return (
        sliced.select(
            *_SLICE_KEYS,
            share,
            degree,
            col("own.target").alias("targets"),
            "own.target_slices",
        ),
        hubs,
    )


def _choose_cheapest_method(
    graph: CitationGraph, requests: int, settings: WalkSettings
) -> tuple[Callable, float]:
    """Return the method with the fewest expected pushes, and its estimated peak pushes per step."""
    num_edges, (steps, quantum) = 2 * graph.edge_count, _plan_sampling(settings)
    solver_step_cost = (
        math.ceil(requests / len(_LANE_COLUMNS)) * num_edges * _PUSHES_PER_WIDE_ROW
    )
    if settings.certain or not solver_step_cost:
        return _solve, solver_step_cost
    sampling_costs = [
        requests * min(num_edges, (1 - settings.stop_probability) ** step / quantum)
        for step in range(steps)
    ]
    bidirectional_cost, least_push = _plan_bidirectional(graph, requests, settings)
    choices = [
        (
            solver_step_cost
            * len(compute_chebyshev_step_sizes(settings, graph.max_degree)),
            _solve,
            solver_step_cost,
        ),
        (sum(sampling_costs), _estimate_by_sampling, sampling_costs[0]),
    ]
    # Bidirectional estimation takes the most steps, so it only pays off when each step is large enough to keep tasks busy.
    if sampling_costs[0] > _MIN_PUSHES_PER_TASK:
        choices.append(
            (
                bidirectional_cost,
                partial(_estimate_bidirectional, least_push=least_push),
                bidirectional_cost / 2,
            )
        )
    return min(choices, key=lambda choice: choice[0])[1:]


def _starts(graph: CitationGraph, histories: DataFrame, hubs: DataFrame) -> DataFrame:
    seeds = (
        filter_not_null(histories, "request_id")
        .select("request_id", "work_id")
        .distinct()
    )
    valid_seeds = seeds.join(graph.vertices, "work_id", "left_semi")
    with_sizes = with_group_size(
        valid_seeds, valid_seeds, ["request_id"], "size"
    ).withColumn("work_id", graph.pack("work_id"))
    initial_mass = expr(f"{_FIXED_POINT_SCALE} DIV size")
    with_slices = with_sizes.join(hubs, "work_id", "left").fillna({"slices": 1})
    return with_slices.select(
        *_WALK_STATE_KEYS, initial_mass.alias("residual"), initial_mass.alias("visits")
    )


@contextmanager
def _cache_partitioned_adjacency(
    graph: CitationGraph, stored: scratch.StagedTable, pushes: int
) -> Iterator[DataFrame]:
    """Yield the adjacency slices, cached in a session whose parallelism is sized for ``pushes`` per step."""
    num_tasks = task_count(
        graph.spark, pushes, _MIN_PUSHES_PER_TASK, _MAX_PUSHES_PER_TASK
    )
    session = clone_session(graph.spark, get_iteration_conf(num_tasks))
    adjacency = (
        stored.read(session)
        .repartition(*_SLICE_KEYS)
        .sortWithinPartitions(*_SLICE_KEYS)
        .persist()
    )
    try:
        with scratch.releasing_shuffles(session):
            yield adjacency
    finally:
        adjacency.unpersist()


def _solve(
    graph: CitationGraph,
    starts: scratch.StagedTable,
    adjacency: DataFrame,
    settings: WalkSettings,
) -> DataFrame:
    """Solve ``visits = starts + damping * inflow`` for each request's ``visits`` to every reachable work."""
    seeds = starts.read(graph.spark)
    session = adjacency.sparkSession
    lanes = _assign_request_lanes(seeds)
    table = scratch.StagedTable(
        _pivot_to_blocks(
            seeds.join(lanes, "request_id"), "visits", "work_id", "slices"
        ),
        "visits",
    )

    sources = table.read(session)
    step_sizes = compute_chebyshev_step_sizes(settings, graph.max_degree)
    visits = sources.withColumns(
        {name: step_sizes[0] * col(name) for name in _LANE_COLUMNS}
    )
    for batch_start in range(1, max(len(step_sizes), 2), _STEPS_PER_TABLE):
        for step_size in step_sizes[batch_start : batch_start + _STEPS_PER_TABLE]:
            visits = _relax(
                visits, sources, adjacency, step_size, 1 - settings.stop_probability
            )
        table = scratch.StagedTable(visits, "visits")
        visits = table.read(session)
    unpivoted = table.read(graph.spark).select(
        "block", "work_id", posexplode(array(_LANE_COLUMNS)).alias("lane", "visits")
    )
    return unpivoted.join(lanes, ["block", "lane"])


def _assign_request_lanes(seeds: DataFrame) -> DataFrame:
    """Assign each request a ``block`` and a ``lane`` (column index) within that block."""
    ranked = with_rank(
        seeds.select("request_id", lit(0).alias("all")).distinct(),
        ["all"],
        ["request_id"],
    )
    num_lanes = len(_LANE_COLUMNS)
    return ranked.selectExpr(
        "request_id",
        f"(rank - 1) DIV {num_lanes} AS block",
        f"int((rank - 1) % {num_lanes}) AS lane",
    )


def _pivot_to_blocks(rows: DataFrame, value: str, *keys: str) -> DataFrame:
    columns = (
        expr(f"sum(if(lane = {lane}, {value}, 0D)) AS {name}")
        for lane, name in enumerate(_LANE_COLUMNS)
    )
    return rows.groupBy("block", *keys).agg(*columns)


def _relax(
    visits: DataFrame,
    sources: DataFrame,
    adjacency: DataFrame,
    size: float,
    damping: float,
) -> DataFrame:
    """Compute ``(1 - size) * visits + size * (sources + damping * inflow)``, using a self-loop for the first term."""

    def if_else(condition: Column, if_true: float, if_false: float) -> Column:
        # Unlike numeric literals, an array literal isn't inlined by codegen, so all steps reuse the compiled code.
        return lit([if_false, if_true])[condition.cast("int")]

    receivers = expr(
        """
        inline(arrays_zip(array_append(ifnull(targets, array()), work_id),
                          array_append(ifnull(target_slices, array()), slices))) AS (receiver, receiver_slices)"""
    )
    sliced = (
        _replicate_per_slice(visits)
        .join(adjacency, _SLICE_KEYS, "left")
        .withColumn("share", col("share") / F.size("targets"))
    )
    is_self_loop = col("receiver") == col("work_id")
    weight = if_else(is_self_loop, 1 - size, size * damping) * when(
        is_self_loop, 1 / col("slices")
    ).otherwise(col("share"))
    messages = sliced.select(*visits.columns, "share", receivers).select(
        "block", "receiver", "receiver_slices", *_LANE_COLUMNS, weight.alias("weight")
    )
    contributions = sources.withColumn(
        "weight", if_else(col("slices") > 0, size, 0.0)
    ).union(messages)
    sums = (expr(f"sum(weight * {name}) AS {name}") for name in _LANE_COLUMNS)
    return contributions.groupBy("block", "work_id", "slices").agg(*sums)


def _replicate_per_slice(state: DataFrame) -> DataFrame:
    return state.withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))


def _plan_sampling(settings: WalkSettings) -> tuple[int, float]:
    """Return the step count and quantum, splitting the absolute error evenly between truncation and sampling."""
    margin = settings.absolute_error / 2
    # The tolerance relative * s + margin is always at least 2 * sqrt(relative * s * margin).
    quantum = 4 * settings.relative_error * margin / _NUM_STD_DEVIATIONS**2
    return math.ceil(math.log(margin) / math.log1p(-settings.stop_probability)), quantum


def _estimate_by_sampling(
    graph: CitationGraph,
    starts: scratch.StagedTable,
    adjacency: DataFrame,
    settings: WalkSettings,
) -> DataFrame:
    """Estimate each request's ``visits`` to the works reached by its sampled walks."""
    steps, quantum = _plan_sampling(settings)
    tables = [
        starts,
        *_run_walks(starts, adjacency, steps, quantum * _FIXED_POINT_SCALE, settings),
    ]
    return sum_by(_read_visits(tables, graph.spark), "request_id", "work_id")


def _plan_bidirectional(
    graph: CitationGraph, requests: int, settings: WalkSettings
) -> tuple[float, float]:
    """Return the expected pushes and the per-neighbour push threshold that best balances forward and reverse cost."""
    degree = col("citation_count") + col("out_degree")
    edges_by_log_degree = dict(
        graph.vertices.filter(degree > 0)
        .groupBy(ceil(log2(degree)))
        .agg(F.sum(degree))
        .collect()
    )
    _, quantum = _plan_sampling(settings)

    def estimate_cost(log_degree_cutoff: int) -> tuple[float, float]:
        max_residual = settings.absolute_error / 2**log_degree_cutoff
        reverse_mass = max_residual * sum(
            num_edges
            for log_degree, num_edges in edges_by_log_degree.items()
            if log_degree > log_degree_cutoff
        )
        least_push = max_residual / _RESIDUAL_PUSH_COST
        forward_cost = requests * _EXACT_PUSH_SHARE / least_push
        return (
            forward_cost + reverse_mass / (quantum * settings.stop_probability),
            least_push,
        )

    return min(map(estimate_cost, range(max(edges_by_log_degree) + 1)))


def _estimate_bidirectional(
    graph: CitationGraph,
    starts: scratch.StagedTable,
    adjacency: DataFrame,
    settings: WalkSettings,
    least_push: float,
) -> DataFrame:
    """Estimate each request's ``visits`` with exact forward pushes, plus reverse walks from high-degree works."""
    session = adjacency.sparkSession
    push_threshold = least_push * _FIXED_POINT_SCALE
    max_forward_steps = (
        math.ceil(math.log(least_push) / math.log1p(-settings.stop_probability)) + 1
    )
    forward_visits = _read_visits(
        [
            starts,
            *_run_walks(
                starts, adjacency, max_forward_steps, 1.0, settings, push_threshold
            ),
        ],
        session,
    )
    degrees = adjacency.groupBy("work_id").agg(F.max("degree").alias("degree"))
    visits, degree = col("visits"), col("degree")
    residual_per_neighbour = (
        F.sum(when(visits < push_threshold * degree, visits)) / degree
    )
    grouped = forward_visits.join(degrees, "work_id", "left").groupBy(
        "request_id", "work_id", "degree"
    )
    forward_totals = grouped.agg(
        F.sum(visits).alias("visits"), residual_per_neighbour.alias("parked")
    )
    forward_table = scratch.StagedTable(
        forward_totals, "pushed", largest=F.max("parked")
    )

    max_residual = forward_table.totals["largest"] or 1.0
    needs_correction = (
        coalesce(degree, lit(0)) * max_residual
        > settings.absolute_error * _FIXED_POINT_SCALE
    )
    high_degree_works = (
        adjacency.filter(needs_correction)
        .groupBy("work_id", "degree")
        .agg((F.max("slice") + 1).alias("slices"))
    )
    origins = high_degree_works.withColumn("request_id", col("work_id"))
    reverse_starts = scratch.StagedTable(
        origins.select(
            *_WALK_STATE_KEYS, floor(degree * max_residual).alias("residual")
        ),
        "walks",
    )
    steps, quantum = _plan_sampling(settings)
    reverse_visits = _read_visits(
        _run_walks(
            reverse_starts, adjacency, steps, quantum * _FIXED_POINT_SCALE, settings
        ),
        graph.spark,
    )
    lanes = scratch.stage(_assign_request_lanes(starts.read(graph.spark)), "lanes")
    residuals = filter_not_null(forward_table.read(graph.spark), "parked").withColumn(
        "parked", col("parked") / max_residual
    )
    corrections = scratch.stage(
        _sum_residual_contributions(
            reverse_visits.withColumnRenamed("request_id", "origin"), residuals, lanes
        ),
        "found",
    )

    within_tolerance, to_correct = (
        forward_table.read(graph.spark).filter(condition)
        for condition in (~needs_correction, needs_correction)
    )
    with_corrections = union_all([to_correct.drop("degree", "parked"), corrections])
    return within_tolerance.drop("degree", "parked").unionByName(
        sum_by(with_corrections, "request_id", "work_id")
    )


def _sum_residual_contributions(
    reverse_visits: DataFrame, residuals: DataFrame, lanes: DataFrame
) -> DataFrame:
    """Sum the reverse walks' ``visits`` weighted by the ``parked`` residual at each work, per request and ``origin``."""
    blocks = _pivot_to_blocks(
        residuals.join(lanes, "request_id").repartition("work_id"), "parked", "work_id"
    )
    sums = array(
        [expr(f"sum(bigint(visits * {name}))") for name in _LANE_COLUMNS]
    ).alias("sums")
    contributions = (
        reverse_visits.join(blocks, "work_id")
        .groupBy("block", col("origin").alias("work_id"))
        .agg(sums)
    )
    unpivoted = contributions.select(
        "block", "work_id", posexplode("sums").alias("lane", "visits")
    )
    return unpivoted.join(lanes, ["block", "lane"]).select(
        "request_id", "work_id", "visits"
    )


def _run_walks(
    state: scratch.StagedTable,
    adjacency: DataFrame,
    steps: int,
    quantum: float,
    settings: WalkSettings,
    push_threshold: float = 0.0,
) -> list[scratch.StagedTable]:
    """Run the walks, staging one table per batch of steps. Each holds only its own ``visits``, not a running total."""
    tables = []
    for batch_start in range(0, steps, _STEPS_PER_TABLE):
        batch_steps = range(batch_start, min(batch_start + _STEPS_PER_TABLE, steps))
        next_state = _advance(
            state.read(adjacency.sparkSession),
            adjacency,
            batch_steps,
            quantum,
            settings,
            push_threshold,
        )
        tables.append(
            state := scratch.StagedTable(next_state, "walks", largest=F.max("residual"))
        )
        if not state.totals["largest"]:
            break
    return tables


def _read_visits(tables: list[scratch.StagedTable], spark: SparkSession) -> DataFrame:
    staged = spark.read.schema(tables[-1].schema).parquet(
        *(table.path for table in tables)
    )
    return staged.select("request_id", "work_id", "visits")


def _advance(
    state: DataFrame,
    adjacency: DataFrame,
    steps: range,
    quantum: float,
    settings: WalkSettings,
    push_threshold: float,
) -> DataFrame:
    """Return the ``visits`` of each step in a batch. The last step's are also the ``residual`` for the next batch."""
    frontier = state.filter("residual > 0")
    step_visits = []
    for step in steps:
        frontier = _push_residuals(
            frontier, adjacency, step, quantum, settings, push_threshold
        )
        step_visits.append(frontier.withColumn("visits", col("residual")))
    return union_all(
        [step_visits[-1], *(visits.drop("residual") for visits in step_visits[:-1])]
    )


def _push_residuals(
    frontier: DataFrame,
    adjacency: DataFrame,
    step: int,
    quantum: float,
    settings: WalkSettings,
    push_threshold: float,
) -> DataFrame:
    """Advance by one step every walk whose residual per neighbour is at least ``push_threshold``.

    When there are as many draws as targets, each target is drawn once and the push is exact.
    """
    outflow = col("outflow")
    num_targets = F.size("targets")
    draws = col("draws")
    # Codegen would inline a numeric literal. Passing the step as a string lets all steps reuse the compiled code.
    random_hash = xxhash64(lit(f"{settings.seed}/{step}"), *_SLICE_KEYS)
    rounds_up = (
        pmod("lot", lit(_FIXED_POINT_SCALE)) / _FIXED_POINT_SCALE * quantum < outflow
    )
    uncapped_draws = (
        when(outflow >= quantum, ceil(outflow / quantum))
        .when(rounds_up, 1)
        .otherwise(0)
    )
    samples = (
        adjacency.join(
            _replicate_per_slice(frontier).withColumn("lot", random_hash), _SLICE_KEYS
        )
        .filter(col("residual") >= push_threshold * col("degree"))
        .withColumn(
            "outflow", (1 - settings.stop_probability) * col("share") * col("residual")
        )
        .withColumn("draws", least(uncapped_draws, num_targets).cast("int"))
        .select("*", posexplode(array_repeat("lot", "draws")).alias("draw", "seed"))
        .withColumn(
            "pick",
            expr(
                "(bigint(draw) * size(targets) + pmod(hash(seed, draw), size(targets))) DIV draws"
            ),
        )
    )
    by_target = samples.groupBy(
        "request_id",
        expr("targets[pick] AS work_id"),
        expr("target_slices[pick] AS slices"),
    )
    return by_target.agg(
        F.sum(floor(greatest(outflow, lit(quantum)) / draws)).alias("residual")
    )
