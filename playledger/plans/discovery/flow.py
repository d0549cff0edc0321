"""Track-to-track transition probabilities and PageRank over consecutive plays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.operators.graphs import page_rank
from playledger.operators.keys import top_per_group
from playledger.operators.numbering import encode_keys, count_keys, build_key_index
from playledger.operators.sessions import count_transitions
from playledger.runtime import materialize
from playledger.sources.inputs import Inputs


def next_track_transitions(
    spark: SparkSession, location: str, *, places: int = 5
) -> DataFrame:
    """Return the most frequent next tracks for each track, for use in an autoplay queue."""
    transitions = count_transitions(Inputs(spark, location).track_plays())
    outgoing_totals = transitions.groupBy("track_id").agg(
        F.sum("transitions").alias("leaving")
    )
    sort_order = [F.desc("transitions"), "next_track_id"]
    top_transitions = top_per_group(transitions, ["track_id"], sort_order, places)
    probability = (F.col("transitions") / F.col("leaving")).alias("probability")
    return top_transitions.join(outgoing_totals, "track_id").select(
        "track_id", "place", "next_track_id", "transitions", probability
    )


def track_flow_rank(
    spark: SparkSession, location: str, *, iterations: int = 20
) -> DataFrame:
    """Score played tracks by running PageRank on the weighted transition graph."""
    plays = Inputs(spark, location).track_plays()
    track_index = build_key_index(count_keys(plays, "track_id"))
    transitions = count_transitions(
        encode_keys(plays, "track_id", track_index), like=plays
    )
    edges = materialize(transitions.toDF("node", "target", "weight"))
    nodes = track_index.selectExpr("number AS node", "key AS track_id")
    scores = nodes.join(page_rank(nodes.select("node"), edges, iterations), "node")
    in_weights = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("arriving")
    )
    return scores.join(in_weights, "node", "left").select(
        "track_id", "score", F.zeroifnull("arriving").alias("transitions_in")
    )
