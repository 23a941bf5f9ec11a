"""Run a corpus job and write its result as Parquet: ``python -m wardcast.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from wardcast.llm.queries import JOBS
from wardcast.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        "wardcast.llm",
        epilog="\n".join(
            f"{name:25}{inspect.getdoc(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument(
        "--input", required=True, help="the folder of documents and pages"
    )
    parser.add_argument(
        "--output", required=True, help="a folder for the result and any files"
    )
    parser.add_argument(
        "--tokenizers", help="the folder of vocabularies, if not TOKENIZER_DIR"
    )
    args = parser.parse_args(argv)

    job = jobs[args.job]
    output_dir = f"{args.output}/{args.job}"
    options = {"output_dir": output_dir, "tokenizer_dir": args.tokenizers}
    kwargs = {
        name: options[name]
        for name in options.keys() & inspect.signature(job).parameters
    }
    result_df = job(start_session(f"wardcast {args.job}"), args.input, **kwargs)
    result_df.write.parquet(f"{output_dir}.parquet")


if __name__ == "__main__":
    main()
