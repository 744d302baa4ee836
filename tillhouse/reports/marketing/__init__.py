"""Marketing reports on campaigns, ad clicks and conversions."""
