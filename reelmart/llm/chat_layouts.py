"""Normalize chat records of any known layout to a canonical turn schema, without UDFs.

The nested field paths of a JSON record are hashed into a schema fingerprint, which selects a
declarative mapping. Paths that no layout reads, such as metadata, are excluded from the hash.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.expressions import let

TURNS_SCHEMA = "array<struct<role string, text string>>"
TURNS_PER_PART = 16


def _get_field(variant: Column, path: str, data_type: str = "string") -> Column:
    return F.try_variant_get(variant, f"$.{path}", data_type)


def _build_turn(role: Column, text: Column) -> Column:
    role, text = (F.coalesce(value, F.lit("")) for value in (role, text))
    return F.struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class TurnSource:
    """Maps the field at ``path`` to a fixed-role turn, appending field ``then`` if non-empty."""

    role: str
    path: str
    then: str | None = None
    is_optional: bool = False

    def needed_paths(self) -> list[str]:
        return [] if self.is_optional else [self.path]

    def paths(self) -> list[str]:
        return [self.path, self.then] if self.then else [self.path]

    def turns(self, record: Column) -> Column:
        text = _get_field(record, self.path)
        if self.then:
            text = F.concat_ws(
                "\n\n", text, F.nullif(_get_field(record, self.then), F.lit(""))
            )
        is_present = _get_field(record, self.path).isNotNull() | (not self.is_optional)
        return F.when(is_present, F.array(_build_turn(F.lit(self.role), text)))


@dataclass(frozen=True)
class MessagesSource:
    """Maps each element of the array at ``path`` to a turn, normalizing roles through ``roles``.

    If ``part`` is set, the ``text`` field may also be an array of objects, whose ``part`` fields
    are concatenated.
    """

    path: str
    role: str
    text: str
    part: str | None = None
    roles: Mapping[str, str] = field(default_factory=dict)

    def needed_paths(self) -> list[str]:
        return [f"{self.path}[]"]

    def paths(self) -> list[str]:
        part_paths = [f"{self.text}[].{self.part}"] if self.part else []
        nested_paths = (
            f"{self.path}[].{name}" for name in (self.role, self.text, *part_paths)
        )
        return [f"{self.path}[]", *nested_paths]

    def turns(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            role = _get_field(message, self.role)
            text = _get_field(message, self.text)
            role_cases = (
                F.when(role == alias, name) for alias, name in self.roles.items()
            )
            if self.part:
                parts = _get_field(message, self.text, "array<variant>")
                part_texts = F.transform(
                    parts, lambda part: _get_field(part, self.part)
                )
                text = F.coalesce(F.array_join(part_texts, ""), text)
            return _build_turn(F.coalesce(*role_cases, role), text)

        return F.transform(
            _get_field(record, self.path, "array<variant>"), parse_message
        )


@dataclass(frozen=True)
class Layout:
    """A chat record layout whose turns are concatenated from ``sources``, in order."""

    name: str
    sources: Sequence[TurnSource | MessagesSource]

    def paths(self) -> set[str]:
        return {path for source in self.sources for path in source.paths()}

    def signatures(self) -> Iterator[str]:
        """Yield each valid combination of this layout's paths, sorted and comma-separated."""
        required = {path for source in self.sources for path in source.needed_paths()}
        optional = sorted(self.paths() - required)
        for count in range(len(optional) + 1):
            for subset in combinations(optional, count):
                yield ",".join(sorted({*required, *subset}))

    def turns(self, record: Column) -> Column:
        source_turns = F.array(*(source.turns(record) for source in self.sources))
        return F.flatten(F.filter(source_turns, lambda turns: turns.isNotNull()))


_SYSTEM_TURN = TurnSource("system", "system", is_optional=True)
_SPEAKER_ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

LAYOUTS = (
    Layout(
        "messages",
        [_SYSTEM_TURN, MessagesSource("messages", "role", "content", part="text")],
    ),
    Layout(
        "speakers",
        [
            _SYSTEM_TURN,
            MessagesSource("conversations", "from", "value", roles=_SPEAKER_ROLES),
        ],
    ),
    Layout(
        "dialogue",
        [MessagesSource("dialogue.turns", "author.role", "text", roles=_SPEAKER_ROLES)],
    ),
    Layout(
        "completion",
        [
            _SYSTEM_TURN,
            TurnSource("user", "prompt"),
            TurnSource("assistant", "completion"),
        ],
    ),
    Layout(
        "response",
        [
            _SYSTEM_TURN,
            TurnSource("user", "prompt"),
            TurnSource("assistant", "response"),
        ],
    ),
    Layout(
        "question",
        [
            _SYSTEM_TURN,
            TurnSource("user", "question"),
            TurnSource("assistant", "answer"),
        ],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            TurnSource("user", "instruction", "input"),
            TurnSource("assistant", "output"),
        ],
    ),
)


def field_paths(variant: Column, depth: int, prefix: Column | None = None) -> Column:
    """Return an object's field paths up to ``depth`` levels, e.g. ``a.b``, ``c[]``, ``c[].d``."""

    def get_entry_paths(entry: Column) -> Column:
        path = (
            entry["key"]
            if prefix is None
            else F.concat(prefix, F.lit("."), entry["key"])
        )

        def expand_path(child: Column, child_path: Column) -> Column:
            nested_paths = (
                [field_paths(child, depth - 1, child_path)] if depth > 1 else []
            )
            return F.concat(F.array(child_path), *nested_paths)

        def get_value_paths(elements: Column) -> Column:
            array_path = F.concat(path, F.lit("[]"))
            element_paths = F.flatten(
                F.transform(elements, lambda x: expand_path(x, array_path))
            )
            return F.coalesce(
                F.array_union(F.array(array_path), element_paths),
                expand_path(entry["value"], path),
            )

        return let(entry["value"].try_cast("array<variant>"), get_value_paths)

    entries = F.map_entries(variant.try_cast("map<string, variant>"))
    return F.coalesce(
        F.flatten(F.transform(entries, get_entry_paths)),
        F.array().cast("array<string>"),
    )


def _fingerprint(record: Column, layouts: Sequence[Layout]) -> Column:
    known_paths = sorted({path for layout in layouts for path in layout.paths()})
    paths = field_paths(record, depth=1 + max(path.count(".") for path in known_paths))
    return F.xxhash64(
        F.array_join(F.sort_array(F.array_intersect(paths, F.lit(known_paths))), ",")
    )


def _layouts_by_fingerprint(layouts: Sequence[Layout]) -> Column:
    names_by_signature = {}
    for layout in layouts:
        for signature in layout.signatures():
            names_by_signature.setdefault(signature, layout.name)
    fingerprints = F.array(
        *(F.xxhash64(F.lit(signature)) for signature in names_by_signature)
    )
    return F.map_from_arrays(fingerprints, F.lit(list(names_by_signature.values())))


def normalize_turns(
    records: DataFrame,
    keep: Sequence[str] = ("conv_id",),
    record: str = "record",
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Return the ``keep`` columns with each JSON record's ``fingerprint``, ``layout`` and
    ``turns``, an array of ``role`` and ``text`` structs.

    A null role or text becomes an empty string. Records that are null, malformed, or match no
    layout or a mix of several are retained with null layout and turns. If layouts have identical
    paths, the first takes precedence. Rows are processed independently, without a shuffle.
    """

    def normalize_record(parsed: Column) -> Column:
        def resolve_layout(fingerprint: Column) -> Column:
            def apply_layout(name: Column) -> Column:
                cases = (
                    F.when(name == layout.name, layout.turns(parsed))
                    for layout in layouts
                )
                turns = F.coalesce(*cases).cast(TURNS_SCHEMA).alias("turns")
                return F.struct(
                    fingerprint.alias("fingerprint"), name.alias("layout"), turns
                )

            return let(
                F.try_element_at(_layouts_by_fingerprint(layouts), fingerprint),
                apply_layout,
            )

        return let(_fingerprint(parsed, layouts), resolve_layout)

    return records.select(
        *keep, F.inline(F.array(let(F.try_parse_json(record), normalize_record)))
    )


def group_turns(df: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Aggregate ``turn``, ``role`` and ``text`` rows into ``turns`` per ``conv_id`` and ``part``.

    Each part spans ``turns_per_part`` turn numbers, which spreads a long conversation across tasks.
    Concatenating the parts in ascending order restores it. A null role or text becomes an empty
    string. Rows with duplicate turn numbers are all retained, ordered by role and text. Null turn
    numbers go into a null part, and null ids are grouped as one conversation.
    """
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    indexed_turn = F.struct(
        "turn", _build_turn(F.col("role"), F.col("text")).alias("said")
    )
    turns = F.sort_array(F.collect_list(indexed_turn))["said"]
    return df.groupBy("conv_id", part).agg(turns.alias("turns"))
