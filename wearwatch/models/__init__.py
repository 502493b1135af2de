"""Models fitted on fleet data: operating regimes, sensor correlations, wear curves and remaining useful life."""
