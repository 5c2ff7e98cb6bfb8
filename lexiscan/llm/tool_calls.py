"""Link tool calls with their results and write whole conversations as canonical JSON messages.

Calls and results meet in a hash join on the call's identifier.  A call may name
another call whose result it needs; calls keep their turns, except that one which
needs a later call moves right behind that call.  All other turns stay in their places
between the calls.  Arguments are checked against the declared parameters of the
tool, and every message is serialised with sorted keys and no extra white space.

Defined cases: a call without a result has a null ``content`` and is marked
``no result``; of several results the earliest, then smallest, counts; results
without a call are dropped; a needed call that does not exist is ignored; calls in
a cycle come last and are marked ``cycle``; unreadable arguments are marked ``not an
object`` and kept as null; repeated call rows count once; calls with a null identifier
are dropped, as nothing can refer to them; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscan.operators.graphs import resolve_roots
from lexiscan.operators.ordering import row_number_gapless
from lexiscan.sources.sinks import materialize

#: JSON types of parameters, and patterns of the names the parser gives to values of each.
TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
}

#: Sort order of the calls in a conversation; ``place`` is the latest turn among a call and those it needs.
ORDER = ["cycle", "place", "depth", "turn", "call_id"]


#: Without this, a null field would vanish from the JSON.
KEEP_NULLS = {"ignoreNullFields": "false"}


def argument_problems(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """``call_id, problems`` for calls whose arguments break the declared parameters of their tool.

    ``parameters`` has ``tool, parameter, type, required``.  Reported are
    arguments that are unknown, missing or of the wrong type, sorted by text.
    """
    spark = calls.sparkSession
    read = calls.select("call_id", "tool", F.try_parse_json("arguments").alias("value"))
    read = read.withColumn("readable", F.coalesce(F.schema_of_variant("value").startswith("OBJECT"), F.lit(False)))
    unreadable = read.where("not readable").select("call_id", F.lit("not an object").alias("problem"))
    objects = read.where("readable")
    given = spark.sql(
        """SELECT call_id, tool, key AS parameter, schema_of_variant(item.value) AS found
           FROM {objects} AS o, LATERAL variant_explode(o.value) AS item""",
        objects=objects,
    )
    patterns = F.create_map(*(F.lit(x) for pair in TYPES.items() for x in pair))
    known = parameters.select("tool", "parameter", "required", F.lit("^(").alias("a"), patterns[F.col("type")].alias("pattern"))
    known = known.select("tool", "parameter", "required", F.concat("a", "pattern", F.lit(")$")).alias("pattern")).distinct()
    checked = given.join(known, ["tool", "parameter"], "left")
    fits = F.rlike("found", F.col("pattern"))
    wrong = checked.where(F.col("pattern").isNull() | ~fits).select(
        "call_id",
        F.concat(F.when(F.col("pattern").isNull(), "unknown ").otherwise("wrong type "), "parameter").alias("problem"),
    )
    needed = objects.select("call_id", "tool").join(known.where("required").select("tool", "parameter"), "tool")
    missing = needed.join(given.select("call_id", "parameter"), ["call_id", "parameter"], "left_anti").select(
        "call_id", F.concat(F.lit("missing "), "parameter").alias("problem")
    )
    problems = unreadable.unionByName(wrong).unionByName(missing)
    return problems.groupBy("call_id").agg(F.array_sort(F.collect_set("problem")).alias("problems"))


def _linked(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One written row per call with its JSON messages, its problems and the columns of ``ORDER``."""
    known = calls.where("call_id is not null").groupBy("call_id").agg(
        F.min(F.struct("conv_id", "turn", "needs", "tool", "arguments")).alias("call")
    )
    known = materialize(known.select("call_id", "call.*"), "calls")
    chains = resolve_roots(
        known.select(F.col("call_id").alias("id"), F.col("needs").alias("parent"), F.col("turn").alias("place")), greatest="place"
    )
    cycle = F.col("depth").isNull()
    chains = chains.select(F.col("id").alias("call_id"), cycle.alias("cycle"), F.when(~cycle, F.col("place")).alias("place"), "depth")
    first = results.groupBy("call_id").agg(F.min(F.struct("turn", "content")).alias("r"), F.lit(True).alias("answered"))
    linked = (
        known.join(first.hint("shuffle_hash"), "call_id", "left")
        .join(chains, "call_id")
        .join(argument_problems(known, parameters), "call_id", "left")
    )
    answered = F.coalesce("answered", F.lit(False))
    problems = F.concat(
        F.coalesce("problems", F.array().cast("array<string>")),
        F.when(F.col("cycle"), F.array(F.lit("cycle"))).otherwise(F.array().cast("array<string>")),
        F.when(~answered, F.array(F.lit("no result"))).otherwise(F.array().cast("array<string>")),
    )
    call = F.struct(
        F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"), F.lit("call").alias("type")
    )
    result = F.struct(F.col("r.content").alias("content"), F.col("call_id").alias("id"), F.lit("result").alias("type"))
    linked = linked.select(
        "conv_id",
        *ORDER,
        F.to_json(call, KEEP_NULLS).alias("call_json"),
        F.when(answered, F.to_json(result, KEEP_NULLS)).alias("result_json"),
        problems.alias("problems"),
    )
    return materialize(linked, "linked")


def linked_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """Calls in an order that respects their needs, each with its result and what is wrong with it.

    ``calls`` has ``conv_id, turn, call_id, needs, tool, arguments``; ``needs`` is
    the identifier of a call whose result this one uses, or null.  ``results`` has
    ``call_id, turn, content``.  Returns ``conv_id, position`` (from 1 in each
    conversation), ``call_id, call_json, result_json, problems``.
    """
    placed = row_number_gapless(_linked(calls, results, parameters), ORDER, partition_by=["conv_id"], out="position")
    return placed.select("conv_id", "position", "call_id", "call_json", "result_json", "problems")


def conversation_messages(calls: DataFrame, results: DataFrame, others: DataFrame, parameters: DataFrame) -> DataFrame:
    """Whole conversations, one row per message: calls, each followed by its result, and all other turns.

    ``calls``, ``results`` and ``parameters`` are those of :func:`linked_calls`;
    ``others`` has ``conv_id, turn, role, content`` of the turns that are neither.
    Returns ``conv_id, position`` (from 1 in each conversation), ``call_id`` (null for
    other turns), ``message`` and ``problems`` (null except for calls).
    """
    parts = F.posexplode(F.array_compact(F.array("call_json", "result_json"))).alias("part", "message")
    linked = _linked(calls, results, parameters).select("conv_id", *ORDER, "problems", parts)
    linked = linked.withColumn("problems", F.when(F.col("part") == 0, F.col("problems")))
    message = F.struct("content", "role", F.lit("message").alias("type"))
    plain = others.select("conv_id", F.lit(False).alias("cycle"), F.col("turn").alias("place"), "turn", F.to_json(message, KEEP_NULLS).alias("message"))
    messages = linked.unionByName(plain, allowMissingColumns=True)
    order = [*ORDER, "part", F.xxhash64("message")]
    return row_number_gapless(messages, order, partition_by=["conv_id"], out="position").select(
        "conv_id", "position", "call_id", "message", "problems"
    )
