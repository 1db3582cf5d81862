"""Lab sheet processing: a common schema for all layouts, and checks on rows and labels."""
