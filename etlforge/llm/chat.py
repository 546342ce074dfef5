"""Reply trees formatted as training conversations, with a mask of what to learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etlforge.session import saved

# A turn is <|role|>, a line break, the text, <|end|> and a line break.
END = "<|end|>\n"


def escape(text: Column) -> Column:
    """Put a backslash before each backslash and bar, so that no text can hold a marker."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([\\|])", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every message on a path from a root to a leaf: ``leaf``, ``id`` and ``above``, its distance from the leaf.

    ``messages`` has ``id`` and ``parent`` (NULL for a root).  Each self-join
    doubles how far up a message sees, so a tree of depth d takes log2(d)
    joins.  The views of all joins together then lead from each leaf to its
    ancestors, in steps of falling powers of two.  Messages below a missing
    parent or on a cycle have no root and no path.
    """
    parents = messages.select(F.col("parent").alias("id")).distinct()
    view = messages.select("id", F.col("parent").alias("up")).transform(saved, "reply-view")
    views, total = [view], view.count()
    while (1 << len(views)) <= 2 * total and not view.where("up IS NOT NULL").isEmpty():
        beyond = view.select(F.col("id").alias("up"), F.col("up").alias("next"))
        # Messages that see past their root are still asked by those below them.
        view = (view.where("up IS NOT NULL").join(beyond, "up").select("id", F.col("next").alias("up"))
                .union(view.where("up IS NULL")).transform(saved, "reply-view"))
        views.append(view)
    paths = (view.where("up IS NULL").join(parents, "id", "left_anti")
             .select(F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("above")))
    for level in reversed(range(len(views) - 1)):
        here = F.struct("id", "above")
        there = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("id"), (F.col("above") + (1 << level)).alias("above")))
        paths = (paths.join(views[level].where("up IS NOT NULL"), "id", "left")
                 .select("leaf", F.inline(F.array_compact(F.array(here, there)))))
    return paths


def format_reply_trees(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """Format the best branches of each reply tree as one conversation each.

    ``messages`` has columns ``tree``, ``id`` (unique), ``parent``, ``role``,
    ``text`` and ``score``.  A branch is a path from the root to a leaf; those
    with the highest mean score come first (NULL counts as 0; ties go to the
    smaller leaf id) and ``branches`` of them are kept per tree.

    Returns ``tree``, ``branch`` (from 1), ``formatted`` and ``mask``: where
    the texts of ``learn_from`` stand in it, as spans of ``start`` (from 1)
    and ``length`` in code points.  Texts and roles are escaped reversibly.
    NULL texts and roles are empty.  An empty table gives no rows.
    """
    steps = reply_paths(messages.select("id", "parent")).select("leaf", "id", (-F.col("above")).alias("at"))
    turn = messages.select("id", "tree", "score", (F.coalesce("role", F.lit("")) == learn_from).alias("learned"),
                           F.concat(F.lit("<|"), escape(F.col("role")), F.lit("|>\n")).alias("opening"),
                           escape(F.col("text")).alias("text"))
    steps = steps.join(turn, "id")
    ranked = (steps.groupBy("tree", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("mean"))
              .withColumn("branch", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf")))
              .where(F.col("branch") <= branches).select("leaf", "branch"))
    before = Window.partitionBy("leaf").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("opening") + F.length("text") + len(END)
    placed = steps.join(ranked, "leaf").withColumn(
        "start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("opening") + 1)
    piece = F.struct("at", F.concat("opening", "text", F.lit(END)).alias("piece"), "learned",
                     F.col("start").cast("long").alias("start"), F.length("text").cast("long").alias("length"))
    whole = placed.groupBy("tree", "leaf", "branch").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    return whole.select(
        "tree", "branch", F.array_join(F.col("pieces.piece"), "").alias("formatted"),
        F.transform(F.filter("pieces", lambda p: p["learned"]),
                    lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"))).alias("mask"))


def turns_of(formatted: Column) -> Column:
    """The role and text of each turn, read back from a formatted conversation."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.regexp_extract(piece, r"(?s)^<\|(.*?)\|>\n(.*)$", 1)).alias("role"),
        unescape(F.regexp_extract(piece, r"(?s)^<\|(.*?)\|>\n(.*)$", 2)).alias("text")))


def learned_text(formatted: Column, mask: Column) -> Column:
    """All text under the mask, one span after another."""
    return F.array_join(F.transform(mask, lambda span: unescape(
        F.substring(formatted, span["start"].cast("int"), span["length"].cast("int")))), "")


def chain_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Flat conversations as reply trees of one branch, for ``format_reply_trees``.

    Each row answers the one before it by turn; equal and NULL turns are
    ordered by role and text, so every row is a turn of its own.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    rows = turns.select(F.col(conv_col).alias("tree"), F.col(turn_col).alias("turn"),
                        F.col(role_col).alias("role"), F.col(text_col).alias("text")).withColumn("n", F.row_number().over(order))
    node = lambda n: F.struct("tree", n.alias("n"))
    return rows.select("tree", node(F.col("n")).alias("id"), F.when(F.col("n") > 1, node(F.col("n") - 1)).alias("parent"),
                       "role", "text", F.lit(0.0).alias("score"))
