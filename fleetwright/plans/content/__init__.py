"""Reports derived from post content and titles."""

from fleetwright.plans.content.posts import embedded_video_ids, title_slugs

__all__ = ["embedded_video_ids", "title_slugs"]
