"""Exact Jaccard similarity join and near-duplicate removal based on word shingles."""
