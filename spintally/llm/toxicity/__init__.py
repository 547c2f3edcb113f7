"""A recurrent toxicity classifier, trained in NumPy on a bounded sample and applied to each text in sliding windows."""
