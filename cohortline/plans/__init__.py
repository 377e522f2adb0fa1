"""Full and incremental refresh jobs for the stored model."""
