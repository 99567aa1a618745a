"""File formats and schemas for the shop's six input feeds."""

from tallyshelf.functions.raw_values import (
    FLOAT,
    INTEGER,
    NUMBER_FLAG,
    OPERAND,
    TEXT_FLAG,
    nullable_flag,
)
from tallyshelf.operators.change_rules import NUMERIC_ACTIONS, Rules, method_has_action
from tallyshelf.operators.conform import Field
from tallyshelf.plans.products import STOCK_RULES
from tallyshelf.sources.feed import Feed
from tallyshelf.sources.formats import JSON_ARRAY, KEY_VALUE_TEXT, MESSAGE_PACK, PICKLE


def _song_fields(explicit_field: Field) -> list[Field]:
    return [
        Field("artist"),
        Field("song"),
        Field("duration_ms", INTEGER),
        Field("year", INTEGER),
        Field("tempo", FLOAT),
        Field("genre"),
        Field("instrumentalness", FLOAT),
        explicit_field,
        Field("loudness", FLOAT),
    ]


BOOKS = Feed(
    "book_files",
    PICKLE,
    [
        Field("title"),
        Field("author"),
        Field("genre"),
        Field("pages", INTEGER),
        Field("published_year", INTEGER),
        Field("isbn"),
        Field("rating", FLOAT),
        Field("views", INTEGER),
    ],
)

SALES = Feed(
    "sale_files",
    JSON_ARRAY,
    [Field("title"), Field("price", FLOAT), Field("place"), Field("date")],
)

TEXT_SONGS_FEED = Feed(
    "song_text_files", KEY_VALUE_TEXT, _song_fields(Field("explicit", TEXT_FLAG))
)

MSGPACK_SONGS_FEED = Feed(
    "song_pack_files",
    MESSAGE_PACK,
    _song_fields(Field("explicit", NUMBER_FLAG)),
    defaults={"explicit": False, "loudness": 0.0},
)

# Both song feeds without defaults, so missing fields stay null.
RAW_SONG_FEEDS = tuple(
    Feed(
        feed.name,
        feed.file_format,
        _song_fields(Field("explicit", nullable_flag(flag_type))),
    )
    for feed, flag_type in (
        (TEXT_SONGS_FEED, TEXT_FLAG),
        (MSGPACK_SONGS_FEED, NUMBER_FLAG),
    )
)

PRODUCTS_FEED = Feed(
    "product_files",
    KEY_VALUE_TEXT,
    [
        Field("name"),
        Field("price", FLOAT),
        Field("quantity", INTEGER),
        Field("category"),
        Field("from_city", source_key="fromCity"),
        Field("is_available", TEXT_FLAG, source_key="isAvailable"),
        Field("views", INTEGER),
    ],
)


def build_updates_feed(rules: Rules) -> Feed:
    """Build the change log feed. Commands missing a required numeric parameter are invalid."""
    numeric_param = Field(
        "param_num",
        OPERAND,
        "param",
        checked_when=lambda: method_has_action(rules, *NUMERIC_ACTIONS),
    )
    fields = [
        Field("name"),
        Field("method"),
        numeric_param,
        Field("param_text", source_key="param"),
    ]
    return Feed("update_files", MESSAGE_PACK, fields)


UPDATES_FEED = build_updates_feed(STOCK_RULES)

ALL_FEEDS = (
    BOOKS,
    SALES,
    TEXT_SONGS_FEED,
    MSGPACK_SONGS_FEED,
    PRODUCTS_FEED,
    UPDATES_FEED,
)
