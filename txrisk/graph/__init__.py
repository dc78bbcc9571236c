"""Fraud detectors for the transaction graph, where vertices are accounts and edges are transfers."""
