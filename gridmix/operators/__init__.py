"""DataFrame -> DataFrame operators: cleaning, marts, reports, slices, feeds, register and load."""
