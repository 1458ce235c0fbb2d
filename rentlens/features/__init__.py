"""Feature engineering steps that are fitted on the training split only and can be applied to any rows."""
