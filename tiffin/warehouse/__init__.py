"""Table storage, table specs, load cursors and the resumable loader."""
