"""Reference implementation of connected components using depth-first search."""

from collections import defaultdict


def connected_component_labels(nodes, edges):
    neighbours, labels = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels
