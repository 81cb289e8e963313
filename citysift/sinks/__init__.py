"""Writers for text lines, single files, compacted copies and versioned tables."""

from citysift.sinks.files import (
    compact,
    complete_version,
    complete_versions,
    current_version,
    delete_made_path,
    has_version,
    list_names,
    new_version_folder,
    path_exists,
    publish_next_version,
    publish_version,
    read_current,
    read_table,
    refuse_existing,
    touch,
    write_keyed_text,
    write_lines,
    write_single_text_file,
    write_split_tables,
    write_table,
)

__all__ = [
    "compact",
    "complete_version",
    "complete_versions",
    "current_version",
    "delete_made_path",
    "has_version",
    "list_names",
    "new_version_folder",
    "path_exists",
    "publish_next_version",
    "publish_version",
    "read_current",
    "read_table",
    "refuse_existing",
    "touch",
    "write_keyed_text",
    "write_lines",
    "write_single_text_file",
    "write_split_tables",
    "write_table",
]
