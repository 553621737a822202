"""Catalog record schema: the twelve fields and their keys in JSON Lines files."""

from typing import NamedTuple

UNKNOWN = "未知"
NAME_SEPARATOR = "、"

TEXT = "string"
COUNT = "bigint"
NUMBER = "double"
NAMES = "array<string>"


class Field(NamedTuple):
    column: str
    key: str
    type: str


# Column name, JSON key and type of each field, in serialization order.
FIELDS = (
    Field("cover_url", "封面", TEXT),
    Field("title", "名称", TEXT),
    Field("rank", "排名", COUNT),
    Field("episodes", "话数", COUNT),
    Field("air_date", "放送时间", TEXT),
    Field("director", "导演", TEXT),
    Field("writers", "脚本", NAMES),
    Field("score", "评分", NUMBER),
    Field("votes", "评分人数", COUNT),
    Field("detail_url", "详情页", TEXT),
    Field("media_type", "类型", TEXT),
    Field("voice_actors", "声优", NAMES),
)
FIELD_BY_COLUMN = {field.column: field for field in FIELDS}
COLUMNS = tuple(FIELD_BY_COLUMN)

# Columns available from a list page alone.
LIST_COLUMNS = tuple(
    name for name in COLUMNS if name not in ("media_type", "voice_actors")
)

# Title attributes. Excludes detail_url (the primary key) and rank (specific to a listing).
TITLE_COLUMNS = tuple(name for name in COLUMNS if name not in ("detail_url", "rank"))

# Columns covered by the quality check, in report order.
CHECKED_COLUMNS = tuple(
    "title episodes air_date director writers voice_actors score votes media_type".split()
)

# Keys for a card's source position. Omitted from JSON Lines, where they would make identical records differ.
PAGE_KEY = ("listing_id", "page")
CARD_KEY = (*PAGE_KEY, "pos")
KEYED_RECORD_SCHEMA = "listing_id bigint, page int, pos int, " + ", ".join(
    f"{f.column} {f.type}" for f in FIELDS
)
