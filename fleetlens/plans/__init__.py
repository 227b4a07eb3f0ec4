"""Report, view, collection and refresh jobs taking (spark, root)."""
