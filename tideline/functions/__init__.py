"""Column functions for geometry, bounding boxes, dates and names."""
