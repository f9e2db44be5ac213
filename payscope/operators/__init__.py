"""DataFrame-to-DataFrame operators of the offer report and the supporting analyses."""
