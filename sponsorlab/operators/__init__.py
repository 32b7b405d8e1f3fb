"""DataFrame-in, DataFrame-out operators of the listing-ad business."""
