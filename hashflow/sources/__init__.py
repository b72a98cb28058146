"""Where posts and topic records come from and go to: tables, corpus files, topics."""

from hashflow.sources.tables import read_table, read_tag_pool, table_path
from hashflow.sources.corpus import (
    corpus_files_summary,
    read_posts,
    with_read_position,
    with_stored_position,
    write_posts,
    write_posts_json_arrays,
)

__all__ = [
    "read_table", "read_tag_pool", "table_path", "corpus_files_summary", "read_posts",
    "with_read_position", "with_stored_position", "write_posts", "write_posts_json_arrays",
    
]
