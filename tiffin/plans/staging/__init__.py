"""The staging layer: the latest raw state of every source object."""
