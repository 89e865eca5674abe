"""DataFrame plans of the three domains: music star schema, keyed play tables and the
environmental warehouse."""
