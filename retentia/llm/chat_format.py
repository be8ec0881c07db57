r"""Formatting conversations as one training text each, with a loss mask.

Each run of turns of one role is a block of the template::

    ### user: first question</more>second question</turn>
    ### assistant: an answer</turn>

Inside roles and texts every backslash is doubled, ``#`` becomes ``\h`` and
``<`` becomes ``\l`` (and ``:`` becomes ``\c`` in roles), so that no text can
be taken for a control string and reading the turns back gives exactly what
went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, COLON, MORE, END = "### ", ": ", "</more>", "</turn>\n"
LEARNED_ROLE = "assistant"
_WRITTEN = {"#": "\\h", "<": "\\l", ":": "\\c"}


def _escape(text: Column, plain: str = "#<") -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for char in plain:
        text = F.replace(text, F.lit(char), F.lit(_WRITTEN[char]))
    return text


def unescape(text: Column) -> Column:
    """The text as it was before formatting. Doubled backslashes are set aside meanwhile."""
    def plain(part: Column) -> Column:
        for char, written in _WRITTEN.items():
            part = F.replace(part, F.lit(written), F.lit(char))
        return part
    return F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, ``formatted`` and ``segments``.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored.
    ``segments`` cuts the formatted text into pieces with a flag ``learned``:
    the loss mask, true for the texts of assistant turns and nothing else.
    Turns stand in the order of ``turn``, null first, ties by role and text;
    repeated rows stay. A null text is empty, and so is a null role. Rows
    without conv_id form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = (turns.select("conv_id", turn.alias("turn")).groupBy("conv_id")
               .agg(F.sort_array(F.collect_list("turn")).alias("turns")))

    def pieces(this: Column, at: Column) -> Column:
        """What leads up to the text of a turn, and the text."""
        heading = F.concat(F.lit(HEAD), _escape(this["role"], "#<:"), F.lit(COLON))
        lead = (F.when(at == 0, heading)
                .when(F.get("turns", at - 1)["role"] == this["role"], F.lit(MORE))
                .otherwise(F.concat(F.lit(END), heading)))
        return F.array(F.struct(lead.alias("text"), F.lit(False).alias("learned")),
                       F.struct(_escape(this["text"]).alias("text"), (this["role"] == LEARNED_ROLE).alias("learned")))

    closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("learned")))
    return (ordered.select("conv_id", F.concat(F.flatten(F.transform("turns", pieces)), closing).alias("segments"))
            .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation was made of."""
    block_head = "^" + HEAD + "([^:]*)" + COLON

    def turns_of(block: Column) -> Column:
        role = unescape(F.regexp_extract(block, block_head, 1))
        texts = F.split(F.regexp_replace(block, block_head, ""), MORE)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, END)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns_of))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    learned = F.filter(segments, lambda piece: piece["learned"])
    return F.array_join(F.transform(learned, lambda piece: unescape(piece["text"])), "")
