"""Reply trees as training conversations.

Messages that answer one another form trees. Every path from a first message to an unanswered
one is a conversation. Paths are found from the unanswered messages upwards by self-joins that
double their reach each time, so a thread of a thousand replies takes ten joins. The branches
of a tree are ranked by score, and each path is written out with turn marks and a loss mask.

Control strings inside texts are broken up by a backslash, which :func:`read_back` undoes.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from neurospan.llm.common import map_batches, materialize

TURN, END = "<|turn|>", "<|end|>"

#: Strings that chat templates and tokenizers in common use read as control tokens.
CONTROL = re.compile(
    r"<(?=\|[^|<>\s]{1,40}\|>)|<(?=/?s>)|<(?=</?SYS>>)|\[(?=/?INST\])|<(?=/?(?:unk|pad|bos|eos|mask)>)"
    r"|<(?=(?:start|end)_of_turn>)"
)
_SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


def escape(text: str) -> str:
    """Break up control strings; every backslash is doubled, so that this can be undone."""
    return CONTROL.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def format_turns(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text of (role, text) turns and the spans of the assistant's texts in it,
    which bear the loss. Null is empty; line breaks in a role become spaces."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = f"{TURN}{escape(' '.join((role or '').splitlines()))}\n"
        body = escape(text or "")
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_back(formatted: str, spans: list[tuple[int, int]]) -> tuple[list[tuple[str, str]], str]:
    """The (role, text) turns of a formatted conversation and all text under the loss mask."""
    turns = []
    for part in formatted.split(TURN)[1:]:
        role, _, rest = part.partition("\n")
        turns.append((unescape(role), unescape(rest[: -len(END) - 1])))
    return turns, "".join(unescape(formatted[a:b]) for a, b in spans)


def reply_paths(links: DataFrame) -> DataFrame:
    """All root-to-leaf paths of ``tree_id``, ``message_id``, ``parent_id``.

    Returns ``tree_id``, ``leaf_id``, ``message_id`` and ``above`` (replies between the
    message and the leaf). A message whose parent is null or not in the tree is a root.
    Messages that answer each other in a circle have no root and are left out, as are the
    replies to them. Message ids must be unique within a tree.
    """
    key = ["tree_id", "message_id"]
    own = links.select(*key)
    parents = own.withColumnRenamed("message_id", "up")
    jumps = materialize(
        links.select(*key, F.col("parent_id").alias("up"))
        .join(parents.withColumn("known", F.lit(True)), ["tree_id", "up"], "left")
        .select(*key, F.when(F.col("known"), F.col("up")).alias("up"))
    )
    answered = jumps.where("up is not null").select("tree_id", F.col("up").alias("message_id"))
    leaves = jumps.join(answered, key, "left_anti")
    found = materialize(
        leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("above"))
    )
    largest = links.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach < largest and jumps.where("up is not null").limit(1).count():
        further = materialize(
            found.join(jumps.where("up is not null"), key)
            .select("tree_id", "leaf_id", F.col("up").alias("message_id"), (F.col("above") + reach).alias("above"))
        )
        found = found.unionByName(further)
        two = jumps.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"))
        jumps = materialize(
            jumps.where("up is not null").join(two, ["tree_id", "up"]).select(*key, F.col("next").alias("up"))
        )
        reach *= 2
    circling = jumps.where("up is not null").select("tree_id", F.col("message_id").alias("leaf_id"))
    return found.join(circling, ["tree_id", "leaf_id"], "left_anti")


def format_branches(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One conversation for each path of the reply trees in ``messages``.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and
    ``score`` (null: 0). Returns ``tree_id``, ``leaf_id``, ``branch`` (1 for the highest sum of
    scores; ties to the smaller leaf), ``formatted`` and ``loss_spans``. With ``best``, only
    that many branches of each tree are formatted.
    """
    paths = reply_paths(messages.select("tree_id", "message_id", "parent_id"))
    scored = paths.join(messages.select("tree_id", "message_id", "score"), ["tree_id", "message_id"])
    branches = scored.groupBy("tree_id", "leaf_id").agg(
        F.sum(F.coalesce(F.col("score").cast("double"), F.lit(0.0))).alias("total")
    )
    order = Window.partitionBy("tree_id").orderBy(F.desc("total"), "leaf_id")
    branches = branches.select("tree_id", "leaf_id", F.row_number().over(order).alias("branch"))
    if best is not None:
        branches = branches.where(F.col("branch") <= best)
    turns = (
        paths.join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
        .groupBy("tree_id", "leaf_id")
        .agg(F.sort_array(F.collect_list(F.struct(-F.col("above"), "role", "text"))).alias("turns"))
        .join(branches, ["tree_id", "leaf_id"])
    )

    def compute(batch):
        done = [format_turns([tuple(t.values())[1:] for t in turns.as_py()]) for turns in batch["turns"]]
        spans = [[{"start": a, "end": b} for a, b in x[1]] for x in done]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return [pa.array([x[0] for x in done], pa.string()), pa.array(spans, kind)]

    fields = [StructField("formatted", StringType()), StructField("loss_spans", _SPANS)]
    return map_batches(turns, ["tree_id", "leaf_id", "branch"], fields, compute)


def threads(conversations: DataFrame) -> DataFrame:
    """Conversations of ``conv_id``, ``turn``, ``role``, ``text`` as reply trees in which each
    row answers the row before it. Rows of the same turn follow by role and text; rows
    without a turn come first."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    return conversations.select(
        F.col("conv_id").alias("tree_id"), place.alias("message_id"), (place - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and digest what is read back from the formatted text.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each turn, a line
    break after each), ``loss_chars`` and ``loss_sha256`` (all text under the loss mask) and
    ``formatted_chars``.
    """
    done = format_branches(materialize(threads(conversations)))

    def compute(batch):
        rows = []
        for text, spans in zip(batch["formatted"].to_pylist(), batch["loss_spans"].to_pylist()):
            turns, learned = read_back(text, [(s["start"], s["end"]) for s in spans])
            told = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((len(turns), _sha256(told), len(learned), _sha256(learned), len(text)))
        columns = list(zip(*rows)) or [[]] * 5
        return [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string()) * 2 + (pa.int64(),))]

    fields = [
        StructField(n, k) for n, k in (
            ("n_turns", LongType()), ("turns_sha256", StringType()), ("loss_chars", LongType()),
            ("loss_sha256", StringType()), ("formatted_chars", LongType()),
        )
    ]
    return map_batches(done.withColumnRenamed("tree_id", "conv_id"), ["conv_id"], fields, compute)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
