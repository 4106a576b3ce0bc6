import sys

from rostermend.cli import main

sys.exit(main())
