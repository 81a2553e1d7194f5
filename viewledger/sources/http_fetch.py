"""HTTP implementation of the `fetch` callable that `LiveService` uses to call the video service."""

import os
import sys
from dataclasses import dataclass
from http.client import HTTPException
from urllib import error, parse, request

from pyspark import cloudpickle

from viewledger.sources.responses import MAX_BATCH_SIZE

API_KEY_ENV_VAR = "VIDEO_API_KEY"

# Maps each endpoint to its URL path and the response parts to request.
_RESOURCES = {
    "channels": ("channels", "contentDetails"),
    "playlists": ("playlistItems", "contentDetails"),
    "videos": ("videos", "snippet,statistics,topicDetails"),
}
# Maps each request column to its query parameter.
_PARAMETERS = {
    "channel_id": "id",
    "playlist_id": "playlistId",
    "page_token": "pageToken",
    "video_ids": "id",
}


@dataclass(frozen=True)
class HttpFetcher:
    """Callable that makes a single HTTP call.

    The API key is read from each executor's environment to keep it out of query plans and logs.
    """

    base_url: str
    timeout_seconds: float = 60

    def __call__(self, endpoint: str, wanted: dict) -> tuple[int, str]:
        resource, parts = _RESOURCES[endpoint]
        query = {
            param: wanted[column]
            for column, param in _PARAMETERS.items()
            if wanted.get(column) is not None
        }
        query |= {
            "part": parts,
            "maxResults": MAX_BATCH_SIZE,
            "key": os.environ[API_KEY_ENV_VAR],
        }
        url = f"{self.base_url.rstrip('/')}/{resource}?{parse.urlencode(query)}"
        try:
            with request.urlopen(url, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode(errors="replace")
        except error.HTTPError as http_error:
            return http_error.code, http_error.read().decode(errors="replace")
        except (OSError, HTTPException) as exc:
            raise ConnectionError(f"No answer from the {endpoint} endpoint") from exc


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
