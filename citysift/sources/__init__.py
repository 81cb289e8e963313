"""Readers of landed tables and positional parsing of their lines; synthetic generators."""

from citysift.sources.generators import DEFAULT_SYLLABLES, generate_points, generate_words
from citysift.sources.landed import (
    CITY_LINES,
    LINE_SCHEMA,
    POINT_SAMPLES,
    POPULATION_SUMMARIES,
    REGION_LINES,
    WORD_LINES,
    city_lines,
    point_samples,
    population_summaries,
    read_table,
    region_lines,
    stream_table,
    table_path,
    word_lines,
)
from citysift.sources.text import read_landed_text, read_text_lines, union_text_files
from citysift.sources.lines import (
    city_records,
    is_complete,
    is_valid_city,
    region_records,
    skip_header,
    usable_regions,
    valid_cities,
)

__all__ = [
    "CITY_LINES",
    "DEFAULT_SYLLABLES",
    "LINE_SCHEMA",
    "POINT_SAMPLES",
    "POPULATION_SUMMARIES",
    "REGION_LINES",
    "WORD_LINES",
    "city_lines",
    "city_records",
    "generate_points",
    "generate_words",
    "is_complete",
    "is_valid_city",
    "point_samples",
    "population_summaries",
    "read_landed_text",
    "read_table",
    "read_text_lines",
    "region_lines",
    "region_records",
    "skip_header",
    "stream_table",
    "table_path",
    "union_text_files",
    "usable_regions",
    "valid_cities",
    "word_lines",
]
