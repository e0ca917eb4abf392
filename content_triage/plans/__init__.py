"""Jobs that compose the operators, the reports over their results, and the
dataset-level entry points that read a folder of delivery tables."""
