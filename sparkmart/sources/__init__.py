"""Table storage, landed feed pages, the live feed reader and database export."""
