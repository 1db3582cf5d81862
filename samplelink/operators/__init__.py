"""DataFrame-to-DataFrame transformations that neither read sources nor publish outputs."""
