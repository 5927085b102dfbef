"""DataFrame -> DataFrame building blocks of the purchase-sequence workflow."""
