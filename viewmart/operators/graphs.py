"""Graph algorithms on contracts: households from shared devices and renewal chains from the subscriber table.

Both need a number of iterations logarithmic in the length of the longest chain. Each iteration is materialized to the
shared scratch space, so query plans stay short and losing an executor only reruns its running tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmart.functions.attributes import total_duration
from viewmart.operators.skew import top_n_per_group, salted_join, compute_skew_stats
from viewmart.operators.usage import drop_null_contracts
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the endpoints of undirected edges ``a, b`` between integer ids. Each component is
    labelled with one of its node ids.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every node is merged into the
    node with the lowest hash among itself and its neighbours. This removes a constant fraction of the nodes regardless
    of graph shape, so the total cost is a small multiple of the first iteration.
    """
    a, b = F.col("a"), F.col("b")
    edges = input_edges.filter(a != b).select(
        F.stack(F.lit(2), a, b, b, a).alias("a", "b")
    )
    skew_stats = compute_skew_stats(edges, "a")
    iterations = []
    while skew_stats.rows or not iterations:
        salt = F.lit(len(iterations))
        neighbour = F.min_by(b, F.xxhash64(salt, b))
        leader = F.when(
            F.xxhash64(salt, neighbour) < F.xxhash64(salt, a), neighbour
        ).otherwise(a)
        leaders = edges.groupBy(a).agg(leader.alias("leader"))
        iterations.append((leaders, skew_stats))
        # Edges are symmetric, so relabelling the source, reversing the edge and relabelling again covers both endpoints.
        source_relabelled = salted_join(edges, leaders, "a", "b", census=skew_stats)
        reversed_edges = source_relabelled.select(
            b.alias("a"), a.alias("b"), F.col("leader").alias("other")
        )
        relabelled = (
            salted_join(reversed_edges, leaders, "a", "b", census=skew_stats)
            .select("leader", "other")
            .toDF("a", "b")
        )
        edges = materialize(relabelled.filter(a != b).distinct(), "edges")
        skew_stats = compute_skew_stats(edges, "a")

    components = iterations.pop()[0].toDF("node", "component")
    for leaders, skew_stats in reversed(iterations):
        leader_components = components.toDF("leader", "component")
        joined = salted_join(
            leaders, leader_components, "leader", "a", "left", skew_stats
        )
        components = joined.select(
            a.alias("node"), F.coalesce("component", "leader").alias("component")
        )
    return components


def resolve_households(log: DataFrame, max_devices: int = 10) -> DataFrame:
    """Return ``Contract, household, household_size``, grouping contracts that ever shared a ``device_id``.

    A contract with more than ``max_devices`` devices is treated as a public account and is not linked to others.
    Collecting ``max_devices + 1`` devices is enough to detect this. The household id is its lowest contract id in
    code point order.
    """
    contract_devices = (
        drop_null_contracts(log).select("Contract", "device_id").distinct()
    )
    devices = F.sort_array(F.collect_list("device_id"))
    contracts = materialize(
        top_n_per_group(
            contract_devices,
            ["Contract"],
            [F.asc_nulls_last("device_id")],
            max_devices + 1,
        )
        .groupBy("Contract")
        .agg(F.when(F.size(devices).between(1, max_devices), devices).alias("devices")),
        "devices",
    )
    private_contracts = contracts.filter(F.col("devices").isNotNull()).withColumn(
        "node", F.col("devices")[0]
    )
    components = connected_components(
        private_contracts.select(
            F.col("node").alias("a"), F.explode("devices").alias("b")
        )
    )
    members = materialize(
        salted_join(private_contracts, components, "node", "Contract", "left").select(
            "Contract", F.coalesce("component", "node").alias("component")
        ),
        "members",
    )
    households = members.groupBy("component").agg(
        F.min("Contract").alias("household"), F.count("*").alias("household_size")
    )
    singletons = contracts.filter(F.col("devices").isNull()).select(
        "Contract", "Contract", F.lit(1)
    )
    return (
        salted_join(members, households, "component", "Contract")
        .drop("component")
        .union(singletons)
    )


def renewal_chains(
    subscribers: DataFrame, warehouse: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Follow ``previous_contract`` to each contract's root and sum the warehouse viewing time along the chain.

    A chain ends at a contract whose predecessor is null or missing from ``subscribers``. Contracts whose chain reaches
    a cycle are flagged ``in_loop`` and have null metrics.
    """
    usage_totals = warehouse.groupBy("Contract").agg(
        F.sum(total_duration(rules)).alias("watched")
    )
    contracts = subscribers.select("Contract", "signed_on", "previous_contract").join(
        usage_totals, "Contract", "left"
    )
    contracts = materialize(contracts.fillna({"watched": 0}), "register")

    is_renewal = F.col("previous_contract").isNotNull()
    zero_hop = _chain_segment(
        F.col("Contract"), F.col("signed_on"), F.lit(0), F.lit(0), F.lit(False)
    )
    one_hop = _chain_segment(
        F.col("Contract"), F.col("signed_on"), F.lit(1), F.col("watched"), is_renewal
    )
    predecessors = contracts.select(
        F.col("Contract").alias("previous_contract"), one_hop.alias("step")
    )
    renewals = salted_join(
        contracts.filter(is_renewal),
        predecessors,
        "previous_contract",
        "Contract",
        "left",
    )
    columns = ["Contract", "watched", "stretch.*"]
    chains = _resolve_chain_roots(
        renewals.withColumn("stretch", F.coalesce("step", zero_hop)).select(columns)
    )
    roots = (
        contracts.filter(~is_renewal).withColumn("stretch", zero_hop).select(columns)
    )

    metrics = {
        "origin_contract": F.col("reaches"),
        "renewals": F.col("links"),
        "customer_since": F.col("since"),
        "chain_duration": F.col("watched") + F.col("inherited"),
    }
    resolved_metrics = [
        F.when(~F.col("goes_on"), metric).alias(name)
        for name, metric in metrics.items()
    ]
    return chains.unionByName(roots).select(
        "Contract", *resolved_metrics, F.col("goes_on").alias("in_loop")
    )


def _chain_segment(
    ancestor: Column,
    signed_on: Column,
    hops: Column,
    duration: Column,
    has_parent: Column,
) -> Column:
    """Build a struct for the path from a contract to an ancestor: the ancestor, its signing date, the number of hops,
    the viewing time of the contracts traversed, and whether the chain continues past that ancestor.
    """
    fields = {
        "reaches": ancestor,
        "since": signed_on,
        "links": hops,
        "inherited": duration,
        "goes_on": has_parent,
    }
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _resolve_chain_roots(segments: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping over renewals only: each iteration appends the current ancestor's segment.

    This doubles the length of every unresolved segment. If an iteration resolves no chain, the rest lead into cycles.
    """
    resolved = []
    prev_unresolved_count = None
    next_segment = F.col("onward")
    while True:
        segments = materialize(segments, "chains")
        resolved.append(segments.filter(~F.col("goes_on")))
        unresolved = segments.filter("goes_on")
        all_segments = reduce(DataFrame.unionByName, resolved, unresolved)
        skew_stats = compute_skew_stats(unresolved, "reaches")
        if skew_stats.rows in (0, prev_unresolved_count):
            return all_segments
        prev_unresolved_count = skew_stats.rows
        segment_lookup = all_segments.select(
            F.col("Contract").alias("reaches"), F.struct("*").alias("onward")
        )
        extended_segment = _chain_segment(
            next_segment["reaches"],
            next_segment["since"],
            F.col("links") + next_segment["links"],
            F.col("inherited") + next_segment["inherited"],
            next_segment["goes_on"],
        )
        joined = salted_join(
            unresolved, segment_lookup, "reaches", "Contract", "left", skew_stats
        )
        segments = joined.withColumn("stretch", extended_segment).select(
            "Contract", "watched", "stretch.*"
        )
