"""DataFrame operators: cohorts, ranking, RFM, profiles, baskets, clustering."""
