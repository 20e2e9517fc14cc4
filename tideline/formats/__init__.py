"""Byte layouts of single files, used inside tasks by the sources and sinks."""
