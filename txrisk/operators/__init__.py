"""DataFrame transformations for cleaning, features, alerts and reports."""
