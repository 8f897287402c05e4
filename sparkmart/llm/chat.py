"""Chat formatting: records of many layouts become canonical turns, then one marked-up text each.

A record's layout is recognised by its schema fingerprint, a hash of its
nested field paths.  The fingerprint selects a declarative mapping that says
where the turns are.  The template writes each turn as

    <|turn|>role<|text|>text<|end|>      or, where the model is trained on the text,
    <|turn|>role<|train|>text<|end|>

Inside roles and texts a backslash is doubled and ``<|`` becomes ``<\\|``, so
markers never occur in them and reading the text back gives every turn as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

END = "<|end|>"
TRAINED_ROLES = ("assistant",)

# Layout: field paths -> turns. A turn is (role, path of its text); a list of
# messages is (list path, role field, text field); rows of one turn each are
# (turn field, role field, text field).
LAYOUTS = {
    ("role", "text", "turn"): {"rows": ("turn", "role", "text")},
    ("messages[].content", "messages[].role"): {"list": ("messages", "role", "content")},
    ("conversations[].from", "conversations[].value"): {"list": ("conversations", "from", "value")},
    ("prompt", "response"): {"turns": (("user", "prompt"), ("assistant", "response"))},
    ("instruction", "output"): {"turns": (("user", "instruction"), ("assistant", "output"))},
    ("input", "instruction", "output"): {
        "turns": (("system", "instruction"), ("user", "input"), ("assistant", "output"))},
}
# Other names that sources use for the canonical roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant"}


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """Sorted nested paths of all leaf fields, ``[]`` standing for the elements of an array."""
    if isinstance(kind, T.StructType):
        inner = [field_paths(f.dataType, f"{path}.{f.name}" if path else f.name) for f in kind.fields]
        return sorted(p for paths in inner for p in paths)
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    return [path]


def schema_fingerprint(paths) -> int:
    """A 64-bit hash of the field paths, the same for every order of columns."""
    value = 0xCBF29CE484222325
    for byte in "\n".join(sorted(paths)).encode():
        value = (value ^ byte) * 0x100000001B3 % (1 << 64)
    return value


_MAPPINGS = {schema_fingerprint(paths): (paths, mapping) for paths, mapping in LAYOUTS.items()}


def select_mapping(schema: T.StructType, id_col: str) -> dict:
    """The mapping for a table's layout; other top-level columns than the layout's own are passed over.

    A layout must match all its fields, and the one with the most fields wins.
    Raises ValueError with the paths found if no layout matches.
    """
    by_field = {f.name: field_paths(f.dataType, f.name) for f in schema.fields if f.name != id_col}
    found = []
    for fingerprint, (paths, mapping) in _MAPPINGS.items():
        tops = {p.split(".")[0].replace("[]", "") for p in paths}
        if schema_fingerprint(p for top in tops for p in by_field.get(top, [])) == fingerprint:
            found.append((len(paths), paths, mapping))
    if not found:
        raise ValueError(f"no chat layout has the fields {sorted(p for paths in by_field.values() for p in paths)}")
    return max(found, key=lambda x: x[:2])[2]


def _turn(role: Column, text: Column) -> Column:
    names = F.coalesce(role, F.lit(""))
    for name, canonical in ROLE_NAMES.items():
        names = F.when(names == name, F.lit(canonical)).otherwise(names)
    return F.struct(names.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def canonical_turns(records: DataFrame, id_col: str) -> DataFrame:
    """One row per record: conv_id and its turns, an array of (role, text) in order.

    Null roles and texts are empty.  In layouts with a row per turn, rows are
    ordered by turn, a null turn last, ties by role and text; repeated rows stay.
    """
    mapping = select_mapping(records.schema, id_col)
    key = F.col(id_col).alias("conv_id")
    if "rows" in mapping:
        turn, role, text = (F.col(c) for c in mapping["rows"])
        rows = records.select(key, F.struct(turn.isNull().alias("last"), turn.alias("turn"), _turn(role, text).alias("t"))
                              .alias("row"))
        return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows")).select(
            "conv_id", F.transform("rows", lambda r: r["t"]).alias("turns"))
    if "list" in mapping:
        field, role, text = mapping["list"]
        items = F.coalesce(F.col(field), F.array().cast(records.schema[field].dataType))
        return records.select(key, F.transform(items, lambda m: _turn(m[role], m[text])).alias("turns"))
    return records.select(key, F.array(*[_turn(F.lit(role), F.col(c)) for role, c in mapping["turns"]]).alias("turns"))


def _escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(chats: DataFrame, trained_roles: tuple[str, ...] = TRAINED_ROLES) -> DataFrame:
    """Adds ``formatted``, the marked-up text of ``turns``; texts of ``trained_roles`` are under the loss mask."""
    def write(turn: Column) -> Column:
        marker = F.when(turn["role"].isin(*trained_roles), F.lit("<|train|>")).otherwise(F.lit("<|text|>"))
        return F.concat(F.lit("<|turn|>"), _escaped(turn["role"]), marker, _escaped(turn["text"]), F.lit(END))

    return chats.withColumn("formatted", F.array_join(F.transform("turns", write), ""))


def read_chats(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text, trained)."""
    pieces = F.split(formatted, r"<\|end\|>")

    def read(piece: Column) -> Column:
        parts = F.split(piece, r"<\|(turn|text|train)\|>")
        return F.struct(_unescaped(parts[1]).alias("role"), _unescaped(parts[2]).alias("text"),
                        F.contains(piece, F.lit("<|train|>")).alias("trained"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), read)


def digests(formatted: DataFrame) -> DataFrame:
    """Counts and checksums of each chat, taken from its formatted text alone."""
    turns = formatted.select("conv_id", F.length("formatted").alias("formatted_chars"),
                             read_chats(F.col("formatted")).alias("turns"))
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: t["text"]), "")
    return turns.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("bigint").alias("formatted_chars"))
