"""Topic modelling: training, model selection, inference and diagnostics.

Training never collects or broadcasts the corpus or the model, so the vocabulary size need not be capped:

- `tiles` partitions the document-term matrix into tiles of documents, each with a routing table for its terms;
- `passes` runs a task on every tile and aggregates the values shared between tiles in Spark;
- `em` implements expectation-maximisation using these passes, with the E-steps in `priors` and `laplace`;
- `spectral` (anchor-word topic recovery) and `gibbs` (Gibbs sampling) use the same passes;
- `fitting`, `sampling` and `selection` are the entry points.
"""
