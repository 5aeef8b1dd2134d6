"""Format reply trees as training texts with a loss mask, using built-in Spark functions.

A conversation is a tree of messages. Self-joins enumerate its root-to-leaf paths, the paths are
ranked by score, and each selected path is rendered as::

    ### user:
    Hello</turn>
    ### assistant:
    Good morning</turn>

Control strings inside roles and texts are escaped, so no text can open or close a turn, and
``parse_turns`` recovers the original turns exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    first,
    inline,
    instr,
    lag,
    length,
    lit,
    nanvl,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from matinee.llm.expressions import (
    extract_span_texts,
    let,
    running_totals,
    to_valid_utf8,
)
from matinee.operators.joins import lookup_join
from matinee.operators.ranking import top_n
from matinee.sources.scratch import materialize, short_lived_shuffles

TURN_START, ROLE_END, TURN_END = "### ", ":\n", "</turn>\n"

# Escapes for control strings. Backslash goes first, so every output backslash starts an escape.
_TEXT_ESCAPES = {"\\": "\\0", "###": "\\1", "</turn>": "\\2"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, "\n": "\\3"}

_LAST_TURN = 2**63 - 1


def format_reply_trees(
    messages: DataFrame, branches: int = 1, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each conversation.

    ``messages`` has ``conv_id, message_id, parent_id, score, role, text``. See
    ``build_reply_paths`` for malformed trees, ``select_best_paths`` for the ranking and
    ``format_paths`` for the output.
    """
    with short_lived_shuffles(messages.sparkSession):
        return format_paths(
            select_best_paths(build_reply_paths(messages), branches),
            messages,
            loss_roles,
        )


def format_conversations(
    turns: DataFrame, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format linear conversations, given as rows of ``conv_id, turn, role, text``.

    Turn numbers may have gaps, and nulls sort last. All rows are kept, including duplicates.
    """
    message_id = coalesce(col("turn").cast("long"), lit(_LAST_TURN))
    messages = turns.select("conv_id", message_id.alias("message_id"), "role", "text")
    previous_id = lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    edges = messages.select("conv_id", "message_id").distinct()
    edges = edges.withColumns({"parent_id": previous_id, "score": lit(0.0)})
    with short_lived_shuffles(turns.sparkSession):
        return format_paths(
            select_best_paths(build_reply_paths(edges), 1), messages, loss_roles
        )


def build_reply_paths(edges: DataFrame) -> DataFrame:
    """Return all root-to-leaf paths as rows of ``conv_id, leaf_id, message_id, height, score``.

    ``edges`` has ``conv_id, message_id, parent_id, score``. The output has one row per message on
    each path, with ``height`` counted from the leaf. Each self-join doubles the path length
    (pointer jumping), so depth n takes log n joins. No message text is shuffled.

    A message with a null or missing parent is a root. Messages with a null id, in a cycle or
    descended from one are excluded. Duplicate ids are merged, keeping the smallest parent id and
    highest score. Null and NaN scores count as 0, and a null ``conv_id`` is a regular key.
    """
    leaves, ancestors = _get_leaves_and_parents(edges)
    paths, stride, previous_count = leaves, 1, None
    # Each ancestor is `stride` levels up. Their count only stops shrinking if cycles remain.
    while (n_ancestors := ancestors.count()) not in (0, previous_count):
        hops = ancestors.selectExpr("conv_id", "start_id AS via", "message_id", "score")
        reached = (
            paths.unionByName(ancestors)
            .withColumnRenamed("message_id", "via")
            .drop("score")
        )
        extended = lookup_join(reached, hops, ["conv_id", "via"]).drop("via")
        extended = materialize(extended.withColumn("height", col("height") + stride))
        paths = paths.unionByName(extended.filter("on_path"))
        ancestors = extended.filter("NOT on_path")
        stride, previous_count = 2 * stride, n_ancestors
    if n_ancestors:
        rootless = ancestors.select("conv_id", "start_id")
        paths = lookup_join(paths, rootless, rootless.columns, "left_anti")
    return paths.selectExpr(
        "conv_id", "start_id AS leaf_id", "message_id", "height", "score"
    )


def select_best_paths(paths: DataFrame, branches: int) -> DataFrame:
    """Return the top paths per conversation as ``conv_id, branch, score, message_id, height``.

    A path's score is the sum of its message scores. Ties are broken by longer path, then by smaller
    leaf id. ``branch`` is the 1-based rank.
    """
    totals = paths.groupBy("conv_id", "leaf_id").agg(
        F.round(F.sum("score"), 9).alias("score"), count("*").alias("length")
    )
    order = [desc("score"), desc("length"), "leaf_id"]
    top_paths = top_n(totals, ["conv_id"], order, branches, rank="branch")
    path_messages = lookup_join(paths.drop("score"), top_paths, ["conv_id", "leaf_id"])
    return path_messages.select("conv_id", "branch", "score", "message_id", "height")


def format_paths(
    paths: DataFrame, messages: DataFrame, loss_roles: Sequence[str]
) -> DataFrame:
    """Return one training example per path: ``conv_id, branch, score, text, loss_spans``.

    The spans cover the escaped texts of the ``loss_roles``. A null role or text is treated as
    empty. Rows with the same message id are ordered by role and text. A tree may be of any size,
    but each path is collected into a single value and must fit in memory.
    """
    sorted_turns = sort_array(collect_list(struct(-col("height"), "role", "text")))
    path_turns = (
        _join_path_messages(paths, messages)
        .groupBy("conv_id", "branch", "score")
        .agg(sorted_turns.alias("turns"))
    )
    example = let(
        transform("turns", lambda turn: _render_turn(turn, loss_roles)),
        _build_training_example,
    )
    return path_turns.select("conv_id", "branch", "score", inline(array(example)))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of ``role, text`` structs."""

    def parse_turn(segment: Column) -> Column:
        role_end = instr(segment, ROLE_END)
        role = substring(segment, len(TURN_START) + 1, role_end - len(TURN_START) - 1)
        text = substr(segment, role_end + len(ROLE_END))
        return struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

    return transform(array_remove(split(formatted, TURN_END), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate and unescape the text covered by the loss spans."""
    return _unescape(array_join(extract_span_texts(formatted, loss_spans), ""))


def _get_leaves_and_parents(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the leaves as single-message paths, and the edge from each message to its parent."""
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    nodes = materialize(
        edges.filter(col("message_id").isNotNull())
        .groupBy("conv_id", col("message_id").alias("start_id"))
        .agg(F.min("parent_id").alias("parent_id"), F.max(score).alias("score"))
    )
    self_edges = nodes.selectExpr(
        "conv_id", "start_id", "start_id AS message_id", "score"
    )
    parent_edges = nodes.selectExpr("conv_id", "start_id", "parent_id AS message_id")
    join_keys = ["conv_id", "message_id"]
    leaves = lookup_join(
        self_edges, parent_edges.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    parents = lookup_join(
        parent_edges.dropna(subset="message_id"), self_edges.drop("start_id"), join_keys
    )
    combined = materialize(
        leaves.selectExpr("*", "0L AS height", "true AS on_path").unionByName(
            parents.selectExpr("*", "1L AS height", "false AS on_path")
        )
    )
    return combined.filter("on_path"), combined.filter("NOT on_path")


def _join_path_messages(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """Join each message's ``role, text`` to its path positions, partitioned by conversation.

    Messages on no path are filtered out first, so a task receives only the selected paths of a
    tree, regardless of its size. If there are few such messages, Spark broadcasts their ids and the
    texts are shuffled only once.
    """
    join_keys = ["conv_id", "message_id"]
    position = struct("branch", "score", "height")
    positions = materialize(
        paths.groupBy(*join_keys).agg(collect_list(position).alias("places"))
    )
    unused_ids = materialize(
        lookup_join(
            messages.select(*join_keys).distinct(), positions, join_keys, "left_anti"
        )
    )
    message_texts = messages.select(
        *join_keys, to_valid_utf8("role").alias("role"), to_valid_utf8().alias("text")
    )
    return (
        lookup_join(message_texts, unused_ids, join_keys, "left_anti")
        .unionByName(positions, allowMissingColumns=True)
        .repartition("conv_id")
        .withColumn(
            "places",
            first("places", ignorenulls=True).over(Window.partitionBy(*join_keys)),
        )
        .filter("text IS NOT NULL")
        .select("conv_id", "role", "text", inline("places"))
    )


def _render_turn(turn: Column, loss_roles: Sequence[str]) -> Column:
    header = concat(
        lit(TURN_START), _escape(turn["role"], _ROLE_ESCAPES), lit(ROLE_END)
    )
    return let(
        _escape(turn["text"], _TEXT_ESCAPES),
        lambda body: struct(
            concat(header, body, lit(TURN_END)).alias("text"),
            when(turn["role"].isin(*loss_roles), length(body)).alias("loss_length"),
        ),
    )


def _build_training_example(turns: Column) -> Column:
    def build_span(loss_length: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        return struct((end - loss_length).alias("start"), end.alias("end"))

    ends = running_totals(transform(turns["text"], lambda text: length(text)))
    spans = F.filter(
        zip_with(turns["loss_length"], ends, build_span),
        lambda s: s["start"].isNotNull(),
    )
    return struct(
        array_join(turns["text"], "").alias("text"), spans.alias("loss_spans")
    )


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for control, escape in escapes.items():
        text = replace(text, lit(control), lit(escape))
    return text


def _unescape(text: Column) -> Column:
    for control, escape in reversed(_ROLE_ESCAPES.items()):
        text = replace(text, lit(escape), lit(control))
    return text
